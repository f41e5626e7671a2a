"""Drop boilerplate lines with a log-template tree, using only DataFrame operations.

As in Drain (He et al., 2017), tokens containing a digit are variables, and each line is routed
through a fixed-depth tree: first by token count, then by leading tokens. Within a leaf, a position
is generalised to `<*>` where the line's token is much rarer than the line's other tokens. Drain
compares lines sequentially; using counts instead is parallel and order-independent. A line is
dropped if its template occurs in enough documents. Exact duplicate documents count once; otherwise
a heavily duplicated article would be treated as boilerplate and removed from every copy.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from claimcloak.llm.documents import document_key, normalize_whitespace
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for classifying a line as boilerplate.

    Attributes:
        min_documents: Minimum number of distinct texts that a recurring template must appear in.
        depth: Number of leading tokens that select a leaf. Prose needs more than the two used for
            logs, because many sentences start with the same words.
        similarity: Minimum fraction of a line's digit-free tokens that must stay constant. A line
            that would keep fewer, or under half of all its tokens, is its own template.
    """

    min_documents: int = 5
    depth: int = 3
    similarity: float = 0.7

    def __post_init__(self):
        if self.min_documents < 2 or self.depth < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Templates need two documents, a leading token and a share up to 1."
            )


DEFAULT_RULES = TemplateRules()


def find_template_lines(
    docs: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Return the document `key`, `line_no` and `template` of each line with a recurring template.

    `key` comes from `document_key()`, and `documents` is the number of distinct texts that contain
    the template.
    """
    lines = _explode_lines(docs, rules.depth)
    # All lines of a template share a leaf, so leaves with too few documents can be pruned early.
    leaves = materialize(
        _find_recurring_values(lines, "leaf", rules).drop("documents"), "leaves"
    )
    lines = materialize(lookup_join(lines, leaves, "leaf", "left_semi"), "leaf-lines")
    templates = materialize(_mine_templates(lines, rules), "templates")
    occurrences = lines.select("key", "line_no", _line_id())
    occurrences = materialize(
        lookup_join(occurrences, templates, "line_id"), "placed-lines"
    )
    recurring = materialize(
        _find_recurring_values(occurrences, "template_id", rules), "recurring-templates"
    )
    return lookup_join(occurrences, recurring, "template_id").select(
        "key", "line_no", "template", "documents"
    )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Remove all lines whose template recurs across documents.

    Lines are split on line feeds and compared in full after whitespace normalisation. Blank lines
    are kept, as are lines that repeat within one document only. Null text stays null. Rows with the
    same text count as one document and get the same result regardless of their ids, which may be
    null. Near duplicates count separately, so drop them first. Empty input returns no rows.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        rules: Settings for classifying a line as boilerplate.

    Returns:
        One row per input row: `doc_id`, remaining `text`, original `n_lines`, and `n_dropped`.
    """
    dropped_lines = (
        find_template_lines(docs, rules)
        .groupBy("key")
        .agg(collect_set("line_no").alias("dropped"))
    )
    texts = docs.select(document_key().alias("key"), "text")
    joined = lookup_join(
        texts, materialize(dropped_lines, "dropped-lines"), "key", "left"
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    return joined.withColumn("lines", split("text", "\n")).select(
        "key.doc_id",
        when(isnull("dropped"), col("text")).otherwise(cleaned_text).alias("text"),
        when(col("text") != "", size("lines"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _explode_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with normalised whitespace and its `leaf` hash."""
    space_count = octet_length("line") - octet_length(replace("line", lit(" ")))
    leading_tokens = _mask_tokens_with_digits(substring_index("line", " ", depth))
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(col("line").rlike(r"\S"))
        .withColumn("line", normalize_whitespace(col("line")))
        .withColumn("leaf", xxhash64(space_count, leading_tokens))
    )


def _mine_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the `template` of each distinct line, with `template_id` as a grouping key."""
    distinct_lines = (
        lines.groupBy("leaf", "line")
        .agg(_count_distinct_documents())
        .select("*", _line_id())
    )
    distinct_lines = materialize(distinct_lines, "line-variants")
    tokens = split(_mask_tokens_with_digits(col("line")), " ")
    fields = (
        distinct_lines.select("*", posexplode(tokens).alias("position", "token"))
        .where(col("token") != WILDCARD)
        .withColumn("field", xxhash64("leaf", "position", "token"))
        .select("line_id", "position", "field", "documents")
    )
    frequent_fields = (
        fields.groupBy("field")
        .agg(F.sum("documents").alias("support"))
        .where(col("support") >= rules.min_documents)
    )
    sorted_supports = sort_array(collect_list(struct("support", "position")), asc=False)
    line_supports = (
        lookup_join(
            fields.drop("documents"),
            materialize(frequent_fields, "common-fields"),
            "field",
        )
        .groupBy("line_id")
        .agg(sorted_supports.alias("supports"))
    )

    # A token is constant if it has over half the support of the token ranked `min_constants`.
    word_count = size(array_remove("tokens", WILDCARD))
    min_constants = ceil(
        greatest(word_count * rules.similarity, size("tokens") / 2)
    ).cast("int")
    constant_positions = F.filter(
        "supports", lambda token: 2 * token.support > col("standard")
    ).position
    template = when(
        isnotnull("standard"), _build_template(col("tokens"), constant_positions)
    )
    return (
        distinct_lines.join(line_supports, "line_id", "left")
        .withColumn("tokens", tokens)
        .withColumn("standard", get("supports", min_constants - 1).support)
        .select("line_id", "leaf", coalesce(template, "line").alias("template"))
        .select(
            "line_id",
            "template",
            _composite_hash_key("leaf", "template").alias("template_id"),
        )
    )


def _build_template(tokens: Column, constant_positions: Column) -> Column:
    """Keep the tokens at the constant positions and replace all others with wildcards."""

    def with_position(pos: Column, token: Column) -> Column:
        return struct(pos.alias("position"), token.alias("token"))

    variable_positions = array_except(
        sequence(lit(0), size(tokens) - 1), constant_positions
    )
    fields = concat(
        transform(constant_positions, lambda pos: with_position(pos, get(tokens, pos))),
        transform(variable_positions, lambda pos: with_position(pos, lit(WILDCARD))),
    )
    return array_join(sort_array(fields).token, " ")


def _find_recurring_values(
    lines: DataFrame, column: str, rules: TemplateRules
) -> DataFrame:
    return (
        lines.groupBy(column)
        .agg(_count_distinct_documents())
        .where(col("documents") >= rules.min_documents)
    )


def _count_distinct_documents() -> Column:
    return count_distinct("key.content").alias("documents")


def _mask_tokens_with_digits(text: Column) -> Column:
    return regexp_replace(text, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def _line_id() -> Column:
    return _composite_hash_key("leaf", "line").alias("line_id")


def _composite_hash_key(leaf_col: str, text_col: str) -> Column:
    return struct(col(leaf_col).alias("leaf"), xxhash64(text_col).alias("text"))
