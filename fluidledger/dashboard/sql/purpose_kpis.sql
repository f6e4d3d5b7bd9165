-- uses: view_additives, volume_by_purpose
SELECT count(*) AS purposes, arg_min(purpose, rank) AS top_purpose,
       if(max(total) > 0, max(volume) / max(total) * 100, 0) AS top_purpose_pct
FROM (SELECT *, (SELECT sum(amount)::DOUBLE FROM view_additives) AS total FROM volume_by_purpose)
