"""Detect the licence of each file in a tree from its own notices or ancestor licence files. Runs entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.license_templates import FALLBACK_LICENSE, TEMPLATES, UNRECOGNIZED
from larder.llm.runtime import workspace
from larder.sources.scratch import Materializer, materialize

_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-][^/]*)?\z"
# A licence notice must contain at least one of these keywords (case-insensitive).
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "public domain",
    "released under",
    "distributed under",
    "redistribution",
    "permission to use",
    "endorse",
    "warrant",
)
_BLANK_LINE = r"\n[\t\r #*/;-]*\n"
_SENTENCE_END = r"[.!?]\s+(?![\s\d])"
_TERM = r"\p{L}+|\d+(?:\.\d+)*"
_POINT_ZERO = r"(?<=\d)\.0(?!\.?\d)"
_SEE_LICENSE_FILE = (
    r"(licen[cs]e|copying)(\.\w+)?\W+file\b|\b(see|file)\W+(licen[cs]e|copying)\b"
)


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7
) -> DataFrame:
    """Return ``license``, ``similarity``, ``basis`` and ``license_path`` for each (``doc_id``, ``path``, ``text``) row.

    Candidate passages are compared with the (licence, text) ``templates`` by TF-IDF cosine similarity. The candidates
    are every sentence, line and paragraph with a licence keyword anywhere in the text, the concatenation of those
    paragraphs, and the full text of a licence file. The best match scoring at least ``min_similarity`` is selected,
    with ties broken by licence name, and ``basis`` is ``notice`` or ``license_file``. A notice that omits the matched
    licence's version yields ``NOASSERTION``.

    Other files inherit from the nearest ancestor folder with a licence file (basis ``inherited``), or get nulls if
    there is none. An unrecognized licence file, such as an empty one, propagates ``NOASSERTION`` rather than a parent
    folder's licence. A header that grants no known licence and refers to the licence file also inherits, even if it
    reserves all rights.

    A file with null text can only inherit, and a file with a null path cannot inherit. Every input row produces an
    output row, even with null ids or duplicate ids, paths or rows. Other columns are ignored.
    """
    with workspace(files.sparkSession) as stage:
        is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
        parsed_files = stage(
            files.select("doc_id", "path", F.lower("text").alias("text")).select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                "path",
                _folder_components("path").alias("folder"),
                is_license_file.alias("is_license_file"),
                _extract_passages(F.col("text"), is_license_file).alias("passages"),
            )
        )
        passages = parsed_files.select(
            "row", F.explode("passages").alias("wording")
        ).withColumn("passage", F.md5("wording"))
        matches = stage(
            _match_templates(
                passages.drop("row").distinct(), templates, min_similarity, stage
            )
        )
        direct_matches = (
            passages.select("row", "passage")
            .join(matches, "passage")
            .groupBy("row")
            .agg(_best_match_agg("match"))
        )
        unrecognized_match = F.struct(
            F.lit(UNRECOGNIZED).alias("license"),
            F.lit(None).cast("double").alias("similarity"),
        )
        match = F.coalesce(
            "match", F.when(F.col("is_license_file"), unrecognized_match)
        ).withField("license_path", F.col("path"))
        refers_to_license_file = F.exists(
            "passages", lambda passage: passage.rlike(_SEE_LICENSE_FILE)
        )
        file_metadata = parsed_files.withColumn(
            "refers", ~F.col("is_license_file") & refers_to_license_file
        ).drop("passages")
        classified_files = stage(
            file_metadata.join(direct_matches, "row", "left").withColumn("match", match)
        )

        basis = (
            F.when(F.col("is_license_file"), "license_file")
            .when(F.isnotnull("match"), "notice")
            .when(F.isnotnull("inherited"), "inherited")
        )
        effective_match = F.coalesce("match", "inherited")
        license_cols = [
            effective_match[name].alias(name)
            for name in ("license", "similarity", "license_path")
        ]
        resolved = classified_files.join(
            stage(_resolve_inherited_licenses(classified_files, stage)),
            "folder",
            "left",
        )
        should_inherit = (
            F.col("refers")
            & F.isnotnull("inherited")
            & F.col("match.license").isin(FALLBACK_LICENSE, UNRECOGNIZED)
        )
        resolved = resolved.withColumn("match", F.when(~should_inherit, F.col("match")))
        return materialize(
            resolved.select("doc_id", "path", *license_cols, basis.alias("basis"))
        )


def _folder_components(path_col: str) -> Column:
    """Split a file path into an array of its folder names."""
    names = F.split(F.regexp_replace(path_col, r"[^/]*\z", ""), "/")
    return F.filter(names, lambda name: ~name.isin("", "."))


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    def has_keyword(passage: Column) -> Column:
        return F.greatest(*(passage.contains(keyword) for keyword in _LICENSE_KEYWORDS))

    def with_sentences(passage: Column) -> Column:
        return F.array_append(
            F.filter(F.split(passage, _SENTENCE_END), has_keyword), passage
        )

    lines, paragraphs = (
        F.filter(F.split(text, delimiter), has_keyword)
        for delimiter in ("\n", _BLANK_LINE)
    )
    passages = F.flatten(F.transform(F.concat(lines, paragraphs), with_sentences))
    # A licence header spans several paragraphs, and all of them are needed to distinguish it from similar licences.
    notices = F.when(
        has_keyword(text), F.array_append(passages, F.array_join(paragraphs, "\n\n"))
    )
    full_text = F.when(is_license_file, text)
    return F.array_distinct(
        F.array_compact(F.array_append(notices.otherwise(F.array()), full_text))
    )


def _best_match_agg(match_col: str, *leading_sort_keys: Column) -> Column:
    """Pick the best match by ``leading_sort_keys``, then licence grants over reserved rights, then similarity."""
    match = F.col(match_col)
    sort_keys = [
        match["license"] == UNRECOGNIZED,
        match["license"] == FALLBACK_LICENSE,
        -match["similarity"],
    ]
    return F.min_by(match, F.struct(*leading_sort_keys, *sort_keys, match)).alias(
        match_col
    )


def _extract_terms(text_col: str) -> Column:
    """Tokenize text into lowercase words and numbers, normalizing versions such as 2.0 to 2."""
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text_col), _POINT_ZERO, ""), F.lit(_TERM), 0
    )


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    terms = texts.select(*key_cols, F.explode(_extract_terms("wording")).alias("term"))
    return terms.groupBy(*key_cols, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    template_array = F.lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    indexed_templates = spark.range(0, 1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "entry")
    )
    return indexed_templates.selectExpr(
        "template", "entry[0] AS license", "entry[1] AS wording"
    )


def _match_templates(
    passages: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
    stage: Materializer,
) -> DataFrame:
    """Return the best template ``match`` for each ``passage`` that meets ``min_similarity``.

    Terms are weighted by inverse document frequency (IDF) across licences. Out-of-vocabulary terms get the maximum IDF
    in a passage's norm. Notices for different licences share most of their words, so a passage must also contain one
    of the template's rarest terms. The licence is identified only if the passage contains every term of the licence
    identifier that appears in the template. Only tables derived from the templates are broadcast.
    """
    template_terms = _term_frequencies(
        _template_table(passages.sparkSession, templates), "template", "license"
    )
    num_licenses = len({name for name, _ in templates})
    idf = F.log1p(
        num_licenses / F.size(F.collect_set("license").over(Window.partitionBy("term")))
    )
    tf_idf = F.col("frequency") * F.coalesce("rarity", F.log1p(F.lit(num_licenses)))
    template_window = Window.partitionBy("template")
    in_name = F.array_contains(_extract_terms("license"), F.col("term"))
    feature_cols = {
        "unit": tf_idf / F.sqrt(F.sum(tf_idf * tf_idf).over(template_window)),
        "is_rarest": F.col("rarity") == F.max("rarity").over(template_window),
        "in_name": in_name,
        "name_terms": F.count_if(in_name).over(template_window),
    }
    template_vectors = stage(
        template_terms.withColumn("rarity", idf)
        .withColumns(feature_cols)
        .drop("frequency")
    )

    passage_terms = _term_frequencies(passages.repartition("passage"), "passage")
    passage_terms = passage_terms.join(
        F.broadcast(template_vectors.select("term", "rarity").distinct()),
        "term",
        "left",
    )
    passage_norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("passage")))
    shared_terms = passage_terms.select(
        "passage", "term", (tf_idf / passage_norm).alias("own")
    ).join(F.broadcast(template_vectors), "term")
    # Round so that floating-point summation order cannot affect tie-breaking.
    similarities = shared_terms.groupBy("passage", "template", "license").agg(
        F.expr("round(sum(own * unit), 9) AS similarity"),
        F.expr("bool_or(is_rarest) AS has_rarest"),
        F.expr("count_if(in_name) = max(name_terms) AS has_name"),
    )
    candidates = similarities.filter(
        (F.col("similarity") >= min_similarity) & F.col("has_rarest")
    )
    license_id = (
        F.when(F.col("has_name"), F.col("license"))
        .otherwise(UNRECOGNIZED)
        .alias("license")
    )
    matches = candidates.withColumn("match", F.struct(license_id, "similarity"))
    return matches.groupBy("passage").agg(
        _best_match_agg("match", -F.col("similarity"))
    )


def _resolve_inherited_licenses(files: DataFrame, stage: Materializer) -> DataFrame:
    """Return each ``folder``'s ``inherited`` match from its nearest ancestor with a licence file, including itself."""
    folder_licenses = stage(
        files.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(_best_match_agg("match"))
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    folder_ancestors = (
        files.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    nearest_licenses = (
        folder_ancestors.join(folder_licenses, "ancestor")
        .groupBy("folder")
        .agg(_best_match_agg("match", -F.size("ancestor")))
    )
    return nearest_licenses.withColumnRenamed("match", "inherited")
