SELECT code AS external_id, store_id, count(*)::DOUBLE AS servings,
       (count(*) FILTER (serving_time > 840))::DOUBLE AS slow_servings
FROM ($servings)
GROUP BY ALL
