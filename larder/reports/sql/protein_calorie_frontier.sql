-- with: named_diets
WITH points AS (
    SELECT diet_name, recipe_id, protein_g, calories_kcal
    FROM silver_recipes JOIN named_diets USING (recipe_id)
    WHERE protein_g IS NOT NULL AND calories_kcal IS NOT NULL
)
SELECT own.*
FROM points own
ANTI JOIN points other
    ON other.diet_name = own.diet_name
    AND other.protein_g >= own.protein_g AND other.calories_kcal <= own.calories_kcal
    AND other.protein_g - other.calories_kcal > own.protein_g - own.calories_kcal
