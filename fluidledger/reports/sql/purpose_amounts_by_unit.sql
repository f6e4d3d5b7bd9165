-- uses: joined_facts
SELECT purpose,
       CASE WHEN filed IN ('litres', 'liters', 'l', 'm3', 'm³') THEN 'litres'
            WHEN filed IN ('kg', 'metric tonnes', 'tonnes', 't') THEN 'kg' ELSE 'unknown' END
                AS unit,
       count(*) AS fact_rows,
       sum(if(filed IN ('m3', 'm³', 'metric tonnes', 'tonnes', 't'), 1000, 1) * amount)::DOUBLE
           AS amount
FROM (SELECT *, lower(component_quantity_uom) AS filed FROM joined_facts)
WHERE purpose IS NOT NULL
GROUP BY ALL
