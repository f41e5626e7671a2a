WITH bases (rounding_base) AS (VALUES (1), (5), (10), (100)),
class_sizes AS (
    SELECT rounding_base, count(*) AS tins
    FROM listed, bases
    GROUP BY rounding_base, ceil(cnt_bene_id / rounding_base), ceil(cnt_clm_id / rounding_base)
)
SELECT rounding_base,
       count(tins) AS classes,
       count(*) FILTER (tins = 1) AS unique_tins,
       coalesce(sum(tins) FILTER (tins <= 10), 0)::BIGINT AS exposed_tins
FROM bases
LEFT JOIN class_sizes USING (rounding_base)
GROUP BY rounding_base
