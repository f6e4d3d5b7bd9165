-- uses: ingest_clean
-- Each amount is scaled to millionths, and an exact half goes to the even neighbour.
WITH summed AS (
    SELECT *, concentration_component AS c, total_component_volume_weight AS v,
           sum(concentration_component::VARCHAR::DECIMAL(38, 18)) OVER (
               PARTITION BY well_licence_number, start_date, component_trade_name,
                            component_quantity_uom)::VARCHAR::DOUBLE AS s
    FROM ingest_clean
), amounts AS (
    SELECT *,
           v * (c / 100) * 1e6 AS p,
           if(abs(p - trunc(p)) = 0.5, 2 * round(p / 2), round(p)) / 1e6 AS pumped_amount,
           if(s > 0, c / s * 100, 0) * 1e6 AS n,
           if(abs(n - trunc(n)) = 0.5, 2 * round(n / 2), round(n)) / 1e6
               AS normalized_concentration,
           normalized_concentration / 100 * v * 1e6 AS a,
           if(abs(a - trunc(a)) = 0.5, 2 * round(a / 2), round(a)) / 1e6 AS normalized_pumped_amount
    FROM summed
)
SELECT * EXCLUDE (c, v, s, p, n, a) FROM amounts
