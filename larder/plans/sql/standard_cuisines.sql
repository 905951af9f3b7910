SELECT unnest(names) AS cuisine_name, region
FROM (VALUES
    ('Africa', ['African']),
    ('Asia', ['Asian', 'Chinese', 'Indian', 'Japanese', 'Korean', 'Thai', 'Vietnamese']),
    ('Caribbean', ['Caribbean']),
    ('Europe', ['British', 'Eastern European', 'European', 'German', 'Irish', 'Nordic']),
    ('Latin America', ['Latin American', 'Mexican']),
    ('Mediterranean', ['French', 'Greek', 'Italian', 'Mediterranean', 'Spanish']),
    ('Middle East', ['Middle Eastern']),
    ('North America', ['American', 'Cajun', 'Southern']),
    (NULL, ['Jewish'])
) AS standard (region, names)
