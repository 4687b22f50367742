"""Benchmark contamination detection that also finds items whose numbers, names or units have been changed.

Documents and benchmark items are normalized to templates in which each number, name and unit is a typed slot.
Template n-grams are hashed and joined. Matches with the same offset between item and document form an *alignment*,
which is valid only if its slots were substituted consistently: each value always maps to the same replacement, and
distinct names map to distinct names. Only built-in DataFrame functions are used, and only matches are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import select_texts, sanitized_text
from candlemill.operators.skew import broadcast_if_small, broadcast_rows
from candlemill.sources.stores import materialize

# Slot placeholders, which sort before every word.
NUMBER, UNIT, NAME = "#", "%", "@"
# Matches a number, a run of letters, a single CJK character, or a unit symbol.
TOKEN_PATTERN = r"[0-9]+(?:[.,][0-9]+){0,6}|[\p{L}\p{M}&&[^぀-鿿]]+|[぀-鿿%$€£¥°]"
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
).split()
# Units of length, weight, volume, time, currency and percentage.
UNITS = (
    "mm cm km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres "
    "inch inches foot feet yard yards mile miles mph mg kg gram grams kilogram kilograms ounce ounces pound pounds "
    "lb lbs ton tons ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros yen $ € £ ¥ "
    "percent % degree degrees °"
).split()
# Words that often start a sentence, so they are not treated as names even when capitalized.
SENTENCE_STARTERS = (
    "after all an and as at before but by calculate does each every find for from given he her his how if in is it "
    "of on she so suppose that the their then there these they this to we what when where which while who why with you"
).split()
KEYS_PER_BROADCAST_ROW = 20


class MatchConfig(NamedTuple):
    """Match thresholds. An item matches if alignments cover ``share`` of it, or one covers ``passage`` tokens."""

    window: int = 6
    share: float = 0.6
    passage: int = 13
    conflict_share: float = 0.25
    """Maximum fraction of conflicting substitutions in an alignment, since numbers can be equal by coincidence."""
    shortest_item: int = 4
    """Minimum item length in tokens. Shorter items would match everywhere and are ignored."""


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return per row: ``doc_id``, ``contaminated``, matched ``item_ids``, maximum ``coverage`` and ``changed_slots``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores whitespace, punctuation and case, except that
    a substituted name is only recognized by its capitalization. Null or empty text on either side matches nothing. An
    item with a null ID still flags a document but is not listed. Duplicate items count once, and each document row is
    evaluated on its own text. Clean rows get an empty item list and zero metrics.
    """
    contaminated = broadcast_if_small(
        _find_contaminated_documents(documents, benchmark, config)
    )
    return (
        documents.select(_document_key())
        .join(contaminated, "document", "left")
        .select(
            "document.doc_id",
            F.isnotnull("coverage").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("coverage", "changed_slots")
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    contaminated = broadcast_if_small(
        _find_contaminated_documents(documents, benchmark, config).select("document")
    )
    keyed_documents = documents.select(_document_key(), F.struct("*").alias("row"))
    return keyed_documents.join(contaminated, "document", "left_anti").select("row.*")


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased ``tokens`` and its ``template``, which has a placeholder for each slot.

    A name is a mixed-case word that is not a common sentence starter. The ``caseless`` template keeps names as
    ordinary tokens, so it does not depend on capitalization.
    """

    def to_template_token(raw_token: Column, token: Column) -> Column:
        return (
            F.when(token.between("0", ":") | token.isin(NUMBER_WORDS), NUMBER)
            .when(token.isin(UNITS), UNIT)
            .when(
                (raw_token == token)
                | token.isin(SENTENCE_STARTERS)
                | (raw_token == F.upper(raw_token)),
                token,
            )
            .otherwise(NAME)
        )

    def unmask_name(template_token: Column, token: Column) -> Column:
        return F.when(template_token == NAME, token).otherwise(template_token)

    # ß uppercases to SS, so normalize it to keep matching case-insensitive.
    raw_tokens = F.regexp_extract_all(
        F.replace("text", F.lit("ß"), F.lit("ss")), F.lit(TOKEN_PATTERN), 0
    )
    return (
        texts.withColumn("spelled", raw_tokens)
        .withColumn("tokens", F.transform("spelled", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("spelled", "tokens", to_template_token))
        .withColumn("caseless", F.zip_with("template", "tokens", unmask_name))
        .drop("text", "spelled")
    )


def _document_key() -> Column:
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        sanitized_text()
    ).alias("text_hash")
    return F.struct(*fields).alias("document")


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per contaminated ``document``."""
    alignments = _filter_consistent_alignments(
        _build_alignments(_join_ngrams(documents, benchmark, config)), config
    )
    num_covered = F.size(F.array_distinct(F.flatten(F.collect_set("places"))))
    item_stats = alignments.groupBy("document", "item_id", "item_hash", "length").agg(
        (num_covered / F.col("length")).alias("coverage"),
        F.max(F.size("places")).alias("longest"),
        F.max("changed_slots").alias("changed_slots"),
    )
    matched_items = item_stats.filter(
        (F.col("coverage") >= config.share) | (F.col("longest") >= config.passage)
    )
    return matched_items.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in ("coverage", "changed_slots")),
    )


def _join_ngrams(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document n-grams to benchmark item n-grams on their hash key."""
    item_ngrams = materialize(_build_item_ngrams(benchmark, config), "benchmark")
    widths = [
        width for (width,) in item_ngrams.select("width").distinct().collect()
    ] or [config.window]
    templates = with_template(select_texts(documents).select(_document_key(), "text"))
    ngrams = _build_ngrams(templates.withColumn("width", F.explode(F.lit(widths))))
    ngrams = ngrams.select(
        "document",
        "key",
        F.col("start").alias("found_at"),
        F.col("tokens").alias("found"),
    )
    # The join key is far narrower than a typical row, so a much larger benchmark can still use a broadcast semi-join.
    num_item_ngrams = item_ngrams.count()
    broadcast_limit = broadcast_rows(item_ngrams.sparkSession)
    if num_item_ngrams * config.window <= broadcast_limit:
        return ngrams.join(F.broadcast(item_ngrams), "key")
    if num_item_ngrams <= KEYS_PER_BROADCAST_ROW * broadcast_limit:
        ngrams = ngrams.join(F.broadcast(item_ngrams.select("key")), "key", "left_semi")
    return ngrams.join(item_ngrams, "key")


def _build_item_ngrams(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    items = with_template(
        benchmark.select("item_id", sanitized_text()).withColumn(
            "item_hash", F.xxhash64("text")
        )
    )
    eligible_items = items.withColumn("length", F.size("tokens")).filter(
        F.col("length") >= config.shortest_item
    )
    return _build_ngrams(
        eligible_items.withColumn("width", F.least("length", F.lit(config.window)))
    ).distinct()


def _build_ngrams(templates: DataFrame) -> DataFrame:
    """Generate all ``width``-token n-grams. Slot-only n-grams are keyed by their values, having no words to match on.

    Capitalization may be purely stylistic, so an n-gram that contains a name is also emitted in its caseless form.
    """

    def slice_ngram(col_name: str) -> Column:
        return F.slice(col_name, F.col("start") + 1, F.col("width"))

    last_start = F.size("template") - F.col("width")
    variants = F.when(
        F.array_contains("template", NAME), F.array("template", slice_ngram("caseless"))
    )
    key = F.xxhash64(
        F.when(F.array_max("template") > NAME, F.col("template")).otherwise(
            slice_ngram("tokens")
        )
    )
    return (
        templates.withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("template", slice_ngram("template"))
        .withColumn("template", F.explode(variants.otherwise(F.array("template"))))
        .withColumns({"key": key, "tokens": slice_ngram("tokens")})
        .drop("caseless")
    )


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Collect the ``matched`` tokens of each alignment. The item's length bounds the size of the collected set."""

    def to_matched_token(template_token: Column, index: Column) -> Column:
        values = F.col("tokens")[index].alias("original"), F.col("found")[index].alias(
            "found"
        )
        return F.struct(
            (F.col("start") + index).alias("place"),
            template_token.alias("form"),
            *values,
        )

    offset = (F.col("found_at") - F.col("start")).alias("shift")
    tokens = matches.withColumn(
        "token", F.explode(F.transform("template", to_matched_token))
    )
    alignments = tokens.groupBy("document", "item_id", "item_hash", "length", offset)
    return alignments.agg(F.collect_set("token").alias("matched"))


def _filter_consistent_alignments(
    alignments: DataFrame, config: MatchConfig
) -> DataFrame:
    """Keep alignments that substitute slots consistently and leave at least a third of their tokens unchanged."""

    def count_distinct(tokens: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.arrays_zip(*(tokens[field].alias(field) for field in fields))
            )
        )

    slots = F.filter("matched", lambda token: token["form"] <= NAME)
    names = F.filter("matched", lambda token: token["form"] == NAME)
    num_substitutions = count_distinct(slots, "original", "found")
    value_conflicts = num_substitutions - count_distinct(slots, "original")
    name_collisions = count_distinct(names, "original", "found") - count_distinct(
        names, "found"
    )
    num_changed = count_distinct(
        F.filter("matched", lambda token: token["original"] != token["found"]), "place"
    )
    return (
        alignments.filter(
            value_conflicts + name_collisions
            <= config.conflict_share * num_substitutions
        )
        .withColumns(
            {"places": F.array_distinct("matched.place"), "changed_slots": num_changed}
        )
        .filter(3 * F.col("changed_slots") <= 2 * F.size("places"))
    )
