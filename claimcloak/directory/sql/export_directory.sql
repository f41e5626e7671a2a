WITH pairs AS (
    SELECT tin, npi, count(DISTINCT bene_id) AS people
    FROM records
    WHERE npi IS NOT NULL
    GROUP BY tin, npi
    HAVING people > 10
),
staff AS (
    SELECT tin,
           list({'npi': npi, 'prvdr_name': prvdr_name, 'cnt_bene_id': people} ORDER BY npi)
               AS entries
    FROM pairs
    LEFT JOIN providers USING (npi)
    GROUP BY tin
)
SELECT vtin, cnt_bene_id, coalesce(entries, []) AS provider_list
FROM token_list
LEFT JOIN staff USING (tin)
WHERE vtin IS NOT NULL
