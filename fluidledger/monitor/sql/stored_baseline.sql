SELECT * FROM monitor_baselines ORDER BY baseline_no DESC LIMIT 1
