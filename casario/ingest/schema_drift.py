"""Detect schema drift by comparing the fields in landed files with the declared schema.

Spark's schema inference merges everything into one schema, which hides how often a field occurs
and when it first appeared. Instead, each file is parsed into a variant and flattened level by level
within the scan. The rare files that are too deeply nested or contain duplicate keys fall back to a
Python UDF with no depth limit.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    inline_outer,
    lit,
    map_entries,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from casario.functions.json_text import JSON_STRING, parse_json_objects
from casario.operators.parsing import repartition_to_cores, with_columns_no_pushdown
from casario.schema import RECORD_SCHEMA
from casario.sinks.scratch import materialize
from casario.sources.archive import read_landing_files

# Covers the outer array of records, the depth of the declared schema, and one extra level.
_LEVELS = 6
_TOKEN = re.compile(rf'{JSON_STRING}|[^"\[\]{{}}]+|.', re.DOTALL)
_JSON_TYPES = {str: "string", float: "number", bool: "boolean"}
_LEAF_COUNTS = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string(), "leaves": pa.int64()})
)


def declared_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of each leaf field in a schema, such as 'itemListElement[].item.@id'."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from declared_paths(
                field.dataType, f"{path}.{field.name}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from declared_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def profile_fields(files: DataFrame) -> DataFrame:
    """Profile well-formed files by leaf path and JSON type, flagging the declared paths."""
    leaf_counts = materialize(_count_leaves_per_file(files))
    relative_path = regexp_replace("path", r"\A(?:\[\])?\.", "").alias("path")
    flattened = leaf_counts.where(col("json_type").isNotNull())
    unparsed = leaf_counts.where(col("content").isNotNull())
    schema_paths = declared_paths(StructType.fromDDL(RECORD_SCHEMA))
    return (
        flattened.select("crawl_date", relative_path, "json_type", "leaves")
        .union(unparsed.select("crawl_date", inline(_count_leaves_batch("content"))))
        .groupBy("path", "json_type")
        .agg(
            F.sum("leaves").alias("leaves"),
            F.count("*").alias("files"),
            F.min("crawl_date").alias("first_crawl"),
        )
        .withColumn("declared", col("path").isin(*schema_paths))
    )


def _count_leaves_per_file(files: DataFrame) -> DataFrame:
    """Count each file's `leaves` by `path` and `json_type`; unparsed files keep their `content`."""
    content, node = col("content"), col("node")
    can_flatten = parse_json_objects(
        content, "struct<`@type`: string>"
    ).isNotNull() & _is_shallow(content)
    parsed_columns = {"node": when(can_flatten, try_parse_json(content))}
    nodes = with_columns_no_pushdown(
        files.select("file_id", "crawl_date", content), parsed_columns
    ).withColumns({"content": when(node.isNull(), content), "path": lit("")})
    for _ in range(_LEVELS):
        nodes = _explode_containers(nodes)
    json_type = expr(
        "decode(schema_of_variant(node), "
        "'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', NULL, NULL, NULL, 'number')"
    )
    grouped = nodes.groupBy(
        "file_id", "crawl_date", "content", "path", json_type.alias("json_type")
    )
    return grouped.agg(F.count("*").alias("leaves"))


def _is_shallow(content: Column) -> Column:
    flat_pattern = rf'(?>[^"\[\]{{}}]+)|{JSON_STRING}'
    nested_pattern = f"(?:{flat_pattern})*+"
    for _ in range(_LEVELS):
        nested_pattern = rf"(?:{flat_pattern}|[\[{{]{nested_pattern}[\]}}])*+"
    return content.rlike(rf"\A{nested_pattern}\z")


def _explode_containers(nodes: DataFrame) -> DataFrame:
    """Explode objects and arrays by one level. Empty ones become null; leaves are unchanged."""
    fields = map_entries(try_variant_get("node", "$", "map<string, variant>"))
    elements = arrays_zip(array(), try_variant_get("node", "$", "array<variant>"))
    members = coalesce(
        fields, elements.cast("array<struct<key: string, value: variant>>")
    )
    segment = coalesce(concat(lit("."), "key"), lit("[]"))
    return (
        nodes.withColumn("members", members)
        .withColumn("leaf", when(col("members").isNull(), col("node")))
        .select("*", inline_outer("members"))
        .withColumn("path", concat_ws("", "path", when(col("leaf").isNull(), segment)))
        .withColumn("node", coalesce("leaf", "value"))
        .select(nodes.columns)
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json_iteratively(content: str) -> object:
    """Parse JSON without recursion by calling `json.loads` on each container, innermost first."""
    parsed_containers, token_stack = [], [[]]

    def resolve_placeholder(value: object) -> object:
        return parsed_containers[int(value[0])] if isinstance(value, list) else value

    def pop_and_parse() -> object:
        return json.loads(
            "".join(token_stack.pop()),
            parse_int=float,
            parse_constant=_reject_json_constant,
        )

    for token in _TOKEN.findall(content):
        if token in ("[", "{"):
            token_stack.append([])
        token_stack[-1].append(token)
        if token in ("]", "}") and len(token_stack) > 1:
            container = pop_and_parse()
            for key in (
                container if isinstance(container, dict) else range(len(container))
            ):
                container[key] = resolve_placeholder(container[key])
            # Represent the parsed container in its parent's text with an `[index]` placeholder.
            token_stack[-1].append(f"[{len(parsed_containers)}]")
            parsed_containers.append(container)
    return resolve_placeholder(pop_and_parse())


def _parse_records(content: str) -> list[dict]:
    try:
        document = _parse_json_iteratively(content)
    except ValueError:
        return []
    records = document if isinstance(document, list) else [document]
    return records if all(isinstance(record, dict) for record in records) else []


def _count_leaves(content: str) -> list[tuple[str, str, int]]:
    leaf_counts = Counter()
    stack = [("", record) for record in _parse_records(content)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict):
            stack += [(f"{path}.{key}", member) for key, member in node.items()]
        elif isinstance(node, list):
            stack += [(f"{path}[]", element) for element in node]
        elif node is not None:
            leaf_counts[path, type(node)] += 1
    # A Unicode escape in a key can produce a lone surrogate, which UTF-8 cannot encode.
    return [
        (path[1:].encode(errors="replace").decode(), _JSON_TYPES[leaf_type], count)
        for (path, leaf_type), count in leaf_counts.items()
    ]


@arrow_udf(from_arrow_type(_LEAF_COUNTS))
def _count_leaves_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [_count_leaves(content.as_py()) for content in contents], _LEAF_COUNTS
    )


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the landed files to show drift from the declared schema."""
    return profile_fields(repartition_to_cores(read_landing_files(spark, data_dir)))
