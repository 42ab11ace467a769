"""Split multiline JSON arrays into chunks that can be parsed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from rxmart.operators.ordered import OrderedGroups, min_before, sum_after, sum_before

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_UP_TO_NEXT_OBJECT_PATTERN = rf"(?s)(?:\A|\{{)(?:{_JSON_STRING_PATTERN}|[^{{\"]++)*+"


def split_json_arrays(lines: DataFrame) -> DataFrame:
    """Split each file before every object in its top-level array, even if it starts mid-line.

    Each chunk's ``text`` is wrapped as a standalone array. All but the last end in a comma, so they
    are padded with an empty object and flagged ``has_filler``. The file is valid JSON if and only
    if all its chunks are. A file that is not an array remains a single chunk.

    A JSON string can't span lines, so each line is split independently before its opening braces,
    and a fragment's nesting depth is the running balance of the preceding brackets.
    """
    # Prepend a space to avoid an empty first match, which would skip a leading brace.
    padded = concat(lit(" "), "line_text")
    matches = regexp_extract_all(padded, lit(_UP_TO_NEXT_OBJECT_PATTERN), 0)
    fragments = lines.select("file_name", "line_no", posexplode(matches))
    stripped = regexp_replace("col", f"(?s){_JSON_STRING_PATTERN}", "")
    depth_delta = regexp_count(stripped, lit(r"[\[{]")) - regexp_count(
        stripped, lit(r"[\]}]")
    )
    annotated = fragments.select(
        "file_name",
        struct("line_no", "pos").alias("place"),
        col("col").alias("fragment"),
        depth_delta.alias("opened"),
        regexp_extract("col", r"\S", 0).alias("lead"),
    )
    file_groups = OrderedGroups.of(annotated, ["file_name"], "place").with_running(
        depth=sum_before("opened"),
        opening=min_before(when(col("lead") != "", struct("place", "lead"))),
    )
    is_boundary = expr("int(depth = 1 and lead = '{' and opening.lead = '[')")
    numbered = file_groups.with_running(cuts_to_come=sum_after(is_boundary)).rows
    chunks = numbered.groupBy("file_name", "cuts_to_come").agg(
        (F.max(is_boundary) == 1).alias("follows_cut"),
        sort_array(collect_list(struct("place", "fragment"))).alias("fragments"),
    )
    concat_args = (
        "if(follows_cut, '[', ''), fragments.fragment, if(has_filler, '{}]', '')"
    )
    return chunks.selectExpr(
        "file_name",
        "cuts_to_come > 0 AS has_filler",
        rf"concat_ws('\n', {concat_args}) AS text",
    )
