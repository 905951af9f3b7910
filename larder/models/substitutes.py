"""Ingredient substitution model.

Two ingredients have the same role if they co-occur with the same ingredients but not with each other, and use similar
units. An ingredient's context is a sparse vector of the ingredients it co-occurs with significantly more often than by
chance. The head word of its name (the last word, as in coconut milk) gives its kind, which is one more feature in that
vector. Only ingredients that share a context feature or their kind can be substitutes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import words
from larder.models.evaluation import is_held_out, save_metrics
from larder.models.role_tiles import shortlist
from larder.operators import baskets
from larder.operators.keyed import top_k_per_group, with_membership_flag
from larder.plans.pairings import count_ingredient_pairs, count_ingredient_uses
from larder.plans.star import Tables, ingredient_links, join_links_to_dimension
from larder.schemas import DIET
from larder.sources.scratch import materialize, scratch_path
from larder.sources.warehouse import Warehouse
from larder.vocabulary import FORBIDDEN_WORDS, STAPLES

# Weight of the kind feature in a role vector. Context features make up the rest.
_KIND_SHARE = 0.5
# Recipe count at which shrinkage halves a substitute's similarity.
_HALF_TRUST = 10
# An ingredient is compatible with a diet if its recipes' tag rate exceeds this fraction of all tagged recipes' rate.
_FITTING_RATE = 0.5
# Compatibility is inconclusive within this many standard errors of that threshold.
_DOUBT = 2
_MIN_INGREDIENTS_OF_A_SWAP = 4
# Approximate number of ingredients per block. A task compares one pair of blocks at a time.
_BLOCK_SIZE = 1024


def ingredient_substitutes(
    spark: SparkSession,
    folder: str,
    *,
    diets: Sequence[str] = ("vegetarian", "vegan", "gluten free", "dairy free"),
    k: int = 5,
    min_evidence: float = 1.5,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the top ``k`` compatible substitutes by role for each diet and incompatible ingredient, one per kind.

    A co-occurrence counts as context if it is over ``min_evidence`` standard deviations above chance. Compatibility is
    learned from tags, and ``diet_share`` is the fraction of the substitute's tagged recipes that have the diet's tag.

    Roles are learned without the held-out recipes. A test case is a held-out recipe that differs from another recipe
    by one swap into a diet. The metrics report the hit rate against a baseline of the diet's most used ingredients.
    """
    model_folder = model_folder or scratch_path(spark, "substitute-model")
    tables = Warehouse(spark, folder)
    uses = materialize(count_ingredient_uses(tables, STAPLES, 1))
    compatibility = materialize(_compute_diet_compatibility(tables, uses, diets))
    incompatible = compatibility.filter("NOT fits").selectExpr(
        "diet_name", "ingredient_id AS item_a", "ingredient_name"
    )
    compatible = compatibility.filter("fits").selectExpr(
        "diet_name",
        "ingredient_id AS item_b",
        "ingredient_name AS substitute_name",
        "use_count",
        "diet_share",
    )
    links = tables["recipe_ingredients"].filter(~is_held_out())
    shrinkage = F.col("use_count") / (F.col("use_count") + _HALF_TRUST)
    offered = compatible.withColumns(
        {"trust": shrinkage, "kind": _extract_head_word("substitute_name")}
    )
    similarities = _role_similarities(
        links, uses, incompatible, offered, min_evidence, k
    )
    candidates = similarities.join(incompatible, "item_a").join(
        offered, ["diet_name", "item_b"]
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    candidates = candidates.withColumn(
        "similarity", F.round(F.col("similarity") * F.col("trust"), 9)
    )
    group_cols = ["diet_name", "item_a"]
    order_by = [F.desc("similarity"), "item_b"]
    best_per_kind = top_k_per_group(candidates, [*group_cols, "kind"], order_by, 1)
    top_k = materialize(
        top_k_per_group(best_per_kind.drop("rank"), group_cols, order_by, k)
    )

    save_metrics(
        _evaluate_substitutes(tables, top_k, incompatible, compatible, k), model_folder
    )
    return top_k.selectExpr(
        "diet_name",
        "item_a AS ingredient_id",
        "ingredient_name",
        "rank",
        "item_b AS substitute_id",
        "substitute_name",
        "similarity",
        "diet_share",
    )


def _role_similarities(
    links: DataFrame,
    uses: DataFrame,
    asking: DataFrame,
    offered: DataFrame,
    min_evidence: float,
    k: int,
) -> DataFrame:
    """Compute the ``similarity`` of each query ``item_a`` to each candidate ``item_b`` that may be in its top ``k``.

    With many recipes, nearly all ingredient pairs share some context, so both sides are partitioned into blocks. A task
    scores all pairs for a pair of blocks, and only those that can still reach the top ``k`` are shuffled.
    """
    cooccurrences = materialize(_count_cooccurrences(links, uses))
    observed = F.col("basket_count")
    expected = F.col("expected")
    # The square root of the Poisson deviance is approximately normal, even for counts of one or two.
    evidence = (
        F.sqrt(2 * F.abs(observed * F.log(observed / expected) - observed + expected))
        - min_evidence
    )
    context = cooccurrences.filter((observed > expected) & (evidence > 0))
    roles = _build_role_features(
        context.withColumn("evidence", evidence), uses
    ).groupBy(F.col("item_a").alias("item"))
    profiles = materialize(
        roles.agg(_collect_sparse_vector("trait", "weight").alias("role")).join(
            _build_unit_profiles(links), "item"
        )
    )

    diets = F.collect_set("diet_name").alias("diets")
    left = materialize(asking.groupBy(F.col("item_a").alias("item")).agg(diets))
    right = materialize(
        offered.groupBy(F.col("item_b").alias("item"), "kind", "trust").agg(diets)
    )
    num_blocks_a, num_blocks_b = (
        side.count() // _BLOCK_SIZE + 1 for side in (left, right)
    )
    left = left.withColumns(
        {
            "block_a": _block("item", num_blocks_a),
            "block_b": _explode_block_ids(num_blocks_b),
        }
    )
    right = right.withColumns(
        {
            "block_a": _explode_block_ids(num_blocks_a),
            "block_b": _block("item", num_blocks_b),
        }
    )

    associated = cooccurrences.filter(observed > expected).join(
        asking, "item_a", "left_semi"
    )
    associated = associated.groupBy(
        F.col("item_a").alias("item"), _block("item_b", num_blocks_b).alias("block_b")
    )
    penalties = associated.agg(
        _collect_sparse_vector("item_b", (expected + 1) / (observed + 1)).alias(
            "kept_apart"
        )
    )
    left = left.join(penalties, ["item", "block_b"], "left")
    # cogroup rejects inputs that share the same column references, so alias the columns separately for each side.
    left, right = (
        side.join(profiles.toDF(*profiles.columns), "item") for side in (left, right)
    )
    tiles = left.groupBy("block_a", "block_b").cogroup(
        right.groupBy("block_a", "block_b")
    )
    return tiles.applyInArrow(
        partial(shortlist, k=k), "item_a bigint, item_b bigint, similarity double"
    )


def _block(item_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(item_col), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _collect_sparse_vector(key: str, value: Column | str) -> Column:
    """Aggregate rows into a sparse vector, represented as a list of key-value structs."""
    return F.collect_list(F.struct(key, value))


def _build_role_features(context: DataFrame, uses: DataFrame) -> DataFrame:
    """Return the ``weight`` of each feature (``trait``) of ``item_a``: its co-occurring ingredient ids and its kind."""
    norms = context.groupBy("item_a").agg(
        F.expr("sqrt(sum(evidence * evidence)) AS norm")
    )
    context_features = context.join(materialize(norms), "item_a").selectExpr(
        "item_a",
        "string(item_b) AS trait",
        f"evidence / norm * sqrt({1 - _KIND_SHARE}) AS weight",
    )
    kind_feature = F.concat(F.lit("kind "), _extract_head_word("ingredient_name"))
    return context_features.union(
        uses.select("ingredient_id", kind_feature, F.lit(_KIND_SHARE**0.5))
    )


def _extract_head_word(name: str) -> Column:
    """Return the last word of a name, or the whole name if it has no letters."""
    return F.coalesce(F.try_element_at(words(name), F.lit(-1)), name)


def _count_cooccurrences(links: DataFrame, uses: DataFrame) -> DataFrame:
    """Return each co-occurring ordered pair with its observed recipe count and the count ``expected`` by chance."""
    pairs = baskets.symmetrize_pairs(materialize(count_ingredient_pairs(links, uses)))
    marginals = materialize(
        pairs.groupBy(F.col("item_a").alias("item")).agg(
            F.expr("double(sum(basket_count)) AS ties")
        )
    )
    expected = F.col("ties_a") * F.col("ties_b") / marginals.agg(F.sum("ties")).scalar()
    return baskets.join_item_attributes(pairs, marginals).select(
        "item_a", "item_b", "basket_count", expected.alias("expected")
    )


def _build_unit_profiles(links: DataFrame) -> DataFrame:
    """Return each ``item``'s link count (``links``) and the square roots of its per-unit counts (``measure``)."""
    by_unit = links.fillna({"unit": ""}).groupBy(
        F.col("ingredient_id").alias("item"), "unit"
    )
    return (
        by_unit.agg(F.expr("double(count(*)) AS links"))
        .groupBy("item")
        .agg(
            _collect_sparse_vector("unit", F.sqrt("links")).alias("measure"),
            F.sum("links").alias("links"),
        )
    )


def _evaluate_substitutes(
    tables: Tables,
    top_k: DataFrame,
    incompatible: DataFrame,
    compatible: DataFrame,
    k: int,
) -> DataFrame:
    recipes = baskets.to_baskets(
        ingredient_links(tables, without=STAPLES), "recipe_id", "ingredient_id"
    )
    by_itemset = recipes.filter(F.size("items") >= _MIN_INGREDIENTS_OF_A_SWAP).groupBy(
        "items"
    )
    swaps = baskets.find_item_swaps(
        materialize(by_itemset.agg(F.bool_and(is_held_out()).alias("held_out")))
    )
    held_out_swaps = swaps.filter("held_out_a OR held_out_b")
    test_swaps = held_out_swaps.join(incompatible, "item_a").join(
        compatible, ["diet_name", "item_b"]
    )
    baseline = top_k_per_group(
        compatible, ["diet_name"], [F.desc("use_count"), "item_b"], k
    ).select("diet_name", "item_b")
    flagged = with_membership_flag(
        with_membership_flag(
            test_swaps, top_k.select("diet_name", "item_a", "item_b"), "offered"
        ),
        baseline,
        "popular",
    )
    return flagged.selectExpr(
        "count(*) AS test_swaps",
        "avg(int(offered)) AS hit_rate",
        "avg(int(popular)) AS baseline_hit_rate",
    )


def _compute_diet_compatibility(
    tables: Tables, uses: DataFrame, diets: Sequence[str]
) -> DataFrame:
    """Return ``diet_share`` and the ``fits`` flag for each ingredient and diet. The flag is null if inconclusive."""
    tags = baskets.to_baskets(
        join_links_to_dimension(tables, DIET), "recipe_id", "diet_name"
    )
    shares = F.array(
        *(F.avg(F.array_contains("items", diet).cast("int")) for diet in diets)
    )
    diet_stats = (
        tables["recipe_ingredients"]
        .join(tags, "recipe_id")
        .groupBy("ingredient_id")
        .agg(shares.alias("shares"), F.count("*").alias("tagged_recipes"))
        .join(uses, "ingredient_id")
        .select(
            *uses.columns,
            "tagged_recipes",
            F.posexplode("shares").alias("index", "diet_share"),
        )
    )
    forbidden_words = F.array(
        *(
            F.lit(list(FORBIDDEN_WORDS.get(diet, ()))).cast("array<string>")
            for diet in diets
        )
    )
    threshold = _FITTING_RATE * F.get("usual_shares", "index")
    margin = F.col("diet_share") - threshold
    is_compatible = F.when(
        F.abs(margin)
        > _DOUBT * F.sqrt(threshold * (1 - threshold) / F.col("tagged_recipes")),
        margin > 0,
    )
    diet_stats = diet_stats.withColumn("usual_shares", tags.agg(shares).scalar())
    return diet_stats.withColumns(
        {
            "diet_name": F.get(F.lit(list(diets)), "index"),
            "fits": is_compatible
            & ~F.arrays_overlap(
                words("ingredient_name"), F.get(forbidden_words, "index")
            ),
        }
    ).drop("index", "usual_shares")
