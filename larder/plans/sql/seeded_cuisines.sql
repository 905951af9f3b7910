-- with: standard_cuisines
SELECT cuisine_name, region FROM dim_cuisines
UNION ALL
SELECT cuisine_name, region FROM standard_cuisines ANTI JOIN dim_cuisines USING (cuisine_name)
