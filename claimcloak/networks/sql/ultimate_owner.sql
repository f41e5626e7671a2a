WITH RECURSIVE named AS (
    SELECT tax_num AS biller, owng_prvdr_tin_num AS owner, count(DISTINCT clm_id) AS claims
    FROM clinic_claims
    WHERE regexp_full_match(biller, '[0-9]{9}') AND biller <> '000000000'
      AND regexp_full_match(owner, '[0-9]{9}') AND owner <> '000000000'
    GROUP BY biller, owner
),
parents AS (
    SELECT biller AS child, first(owner ORDER BY claims DESC, owner) AS parent
    FROM named
    GROUP BY biller
),
ancestors (node, ancestor) AS (
    SELECT child, parent FROM parents
    UNION
    SELECT node, parent FROM ancestors JOIN parents ON ancestor = child
),
-- Only the smallest node of a circle, or one that owns itself, is its own smallest ancestor.
cut AS (
    SELECT * FROM parents
    WHERE child NOT IN (SELECT node FROM ancestors GROUP BY node HAVING min(ancestor) = node)
),
climb (tin, reached, depth) AS (
    SELECT tin, tin, 0 FROM (SELECT biller AS tin FROM named UNION SELECT owner FROM named)
    UNION ALL
    SELECT tin, parent, depth + 1 FROM climb JOIN cut ON reached = child
)
SELECT tin,
       max(reached) FILTER (depth = 1) AS parent_tin,
       arg_max(reached, depth) AS top_tin,
       max(depth) AS depth
FROM climb
GROUP BY tin
