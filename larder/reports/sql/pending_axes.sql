WITH cuisines AS (
    FROM unnest([
        'African', 'Asian', 'American', 'British', 'Cajun', 'Caribbean', 'Chinese', 'Eastern European', 'European',
        'French', 'German', 'Greek', 'Indian', 'Irish', 'Italian', 'Japanese', 'Jewish', 'Korean', 'Latin American',
        'Mediterranean', 'Mexican', 'Middle Eastern', 'Nordic', 'Southern', 'Spanish', 'Thai', 'Vietnamese'
    ]) WITH ORDINALITY AS listed (cuisine, c)
), diets AS (
    FROM unnest(['gluten free', 'ketogenic', 'vegetarian', 'vegan', 'pescetarian', 'paleo', 'whole30'])
        WITH ORDINALITY AS listed (diet, d)
), axes AS (
    SELECT c AS axis_seq, cuisine, NULL AS diet FROM cuisines
    UNION ALL SELECT 27 + d, NULL, diet FROM diets
    UNION ALL SELECT 27 + 7 * c + d, cuisine, diet FROM cuisines, diets
)
SELECT axis_seq::INT AS axis_seq, cuisine, diet, concat_ws('+', cuisine, diet) AS axis_label
FROM axes
ANTI JOIN completed_axes done
    ON done.cuisine = coalesce(axes.cuisine, '__none__') AND done.diet = coalesce(axes.diet, '__none__')
