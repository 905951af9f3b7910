-- with: items
WITH spellings AS (
    SELECT standard, unnest(others) AS spelling
    FROM (VALUES
        ('tbsp', ['T', 'Tbsp', 'Tbsps', 'tb', 'tablespoon', 'tablespoons']),
        ('tsp', ['t', 'teaspoon', 'teaspoons']),
        ('cups', ['c', 'C', 'cup']),
        ('g', ['gram', 'grams']),
        ('kg', ['kilogram', 'kilograms']),
        ('oz', ['ounce', 'ounces']),
        ('fl oz', ['fluid ounce', 'fluid ounces']),
        ('lb', ['lbs', 'pound', 'pounds']),
        ('ml', ['mL', 'milliliter', 'milliliters', 'millilitre', 'millilitres']),
        ('l', ['L', 'liter', 'liters', 'litre', 'litres']),
        ('pt', ['pint', 'pints']),
        ('qt', ['quart', 'quarts']),
        ('gal', ['gallon', 'gallons'])
    ) AS units (standard, others)
)
SELECT raw_unit, nullif(coalesce(exact.standard, lowered.standard, lower(text)), '') AS unit, count(*) AS item_count
FROM (SELECT raw_unit, trim(raw_unit, spaces) AS text FROM items, white_space WHERE raw_unit IS NOT NULL)
LEFT JOIN spellings exact ON exact.spelling = text
LEFT JOIN spellings lowered ON lowered.spelling = lower(text)
GROUP BY 1, 2
