WITH published AS (
    SELECT tin, npi
    FROM organisation_records
    WHERE npi IS NOT NULL
    GROUP BY tin, npi
    HAVING count(DISTINCT bene_id) > 10
),
single_employer AS (
    SELECT npi, any_value(ein) AS guess
    FROM enrollments
    WHERE regexp_full_match(ein, '[0-9]{9}') AND ein <> '000000000'
    GROUP BY npi
    HAVING count(DISTINCT ein) = 1
)
SELECT tin,
       count(*) AS providers,
       count(*) FILTER (guess = tin) AS right_votes,
       coalesce(max(votes) FILTER (guess <> tin), 0) AS best_wrong_votes,
       right_votes > best_wrong_votes AS exposed
FROM (
    SELECT *, count(*) OVER (PARTITION BY tin, guess) AS votes
    FROM published
    LEFT JOIN single_employer USING (npi)
)
GROUP BY tin
