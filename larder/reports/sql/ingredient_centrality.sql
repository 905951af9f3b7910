-- with: named_ingredients
WITH RECURSIVE edges AS (
    SELECT a.ingredient_name AS giver, b.ingredient_name AS taker,
        count(*) / sum(count(*)) OVER (PARTITION BY a.ingredient_name) AS share
    FROM named_ingredients a JOIN named_ingredients b USING (recipe_id)
    WHERE a.ingredient_name NOT IN ('salt', b.ingredient_name) AND b.ingredient_name <> 'salt'
    GROUP BY 1, 2
), scores AS (
    SELECT 0 AS iteration, giver AS name, count(*) AS neighbours, count(*) OVER () AS nodes, 1 / nodes AS score
    FROM edges
    GROUP BY giver
    UNION ALL
    SELECT iteration + 1, taker, count(*), nodes, 0.15::DOUBLE / nodes + 0.85 * sum(score * share)
    FROM scores JOIN edges ON giver = name
    WHERE iteration < 20
    GROUP BY iteration, taker, nodes
)
SELECT name AS ingredient_name, neighbours AS neighbour_count, score FROM scores WHERE iteration = 20
