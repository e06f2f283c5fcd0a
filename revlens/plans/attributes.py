"""Business attributes as rows: single clean values out of property bags whose values may hold groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import strip_repr_quotes

# Values are written as program literals. A group is {'part': value, ...}.
VALUE = r"True|False|None|-?[0-9]+(?:\.[0-9]+)?|u?'[^']*'"
ENTRY = rf"'([^']*)' *: *({VALUE})"
_ANY_ENTRY = rf"'[^']*' *: *(?:{VALUE})"
GROUP = rf"^\{{ *(?:{_ANY_ENTRY}(?: *, *{_ANY_ENTRY})*+)? *\}}\z"


def clean_value(c: F.Column) -> F.Column:
    """A literal's text without its quotes; NULL for ``None``, but not for ``None`` in quotes."""
    return F.when(c != "None", strip_repr_quotes(c))


def business_attribute_table(business: DataFrame) -> DataFrame:
    """One row per business, attribute and part of the attribute's value: business_id, attribute, part, value.

    A group gives a row for each distinct part, the last entry of a name
    counting; ``{}`` gives none. Any other value, malformed groups included,
    gives one row with part NULL. Businesses without attributes have no rows.
    """
    bags = business.select("business_id", F.explode("attributes").alias("attribute", "_raw"))
    text = F.trim("_raw")
    split = bags.select(
        "business_id",
        "attribute",
        text.alias("_text"),
        F.coalesce(F.regexp_like(text, F.lit(GROUP)), F.lit(False)).alias("_group"),
    )
    names, values = (F.regexp_extract_all("_text", F.lit(ENTRY), F.lit(i)) for i in (1, 2))
    entries = split.where("_group").select("business_id", "attribute", names.alias("_names"), values.alias("_values"))
    last = F.expr("filter(sequence(0, size(_names) - 1), i -> NOT array_contains(slice(_names, i + 2, size(_names)), _names[i]))")
    places = F.when(F.size("_names") > 0, last)
    parts = entries.select("*", F.explode(places).alias("_i")).select(
        "business_id",
        "attribute",
        F.col("_names")[F.col("_i")].alias("part"),
        clean_value(F.col("_values")[F.col("_i")]).alias("value"),
    )
    single = split.where("NOT _group").select(
        "business_id", "attribute", F.lit(None).cast("string").alias("part"), clean_value(F.col("_text")).alias("value")
    )
    return single.unionByName(parts)


# The same answer in DuckDB SQL.

BUSINESS_ATTRIBUTE_TABLE_SQL = r"""
WITH v AS (SELECT business_id, e.key AS attribute, trim(e.value, ' ') AS x
           FROM (SELECT business_id, unnest(map_entries(attributes)) AS e FROM business)),
g AS (SELECT *, coalesce(regexp_full_match(x,
        '\{ *(''[^'']*'' *: *(True|False|None|-?[0-9]+(\.[0-9]+)?|u?''[^'']*'') *(, *|\}$))*\}?') AND x LIKE '{%}'
        AND NOT regexp_matches(x, ', *\}$'), false) AS grouped FROM v),
e AS (SELECT business_id, attribute,
             unnest(regexp_extract_all(x, '''([^'']*)'' *: *(True|False|None|-?[0-9]+(\.[0-9]+)?|u?''[^'']*'')', 1)) AS part,
             unnest(regexp_extract_all(x, '''([^'']*)'' *: *(True|False|None|-?[0-9]+(\.[0-9]+)?|u?''[^'']*'')', 2)) AS x,
             generate_subscripts(regexp_extract_all(x, '''[^'']*'' *: *(True|False|None|-?[0-9]+(\.[0-9]+)?|u?''[^'']*'')'), 1) AS i
      FROM g WHERE grouped),
r AS (SELECT business_id, attribute, part, arg_max(x, i) AS x FROM e GROUP BY ALL
      UNION ALL SELECT business_id, attribute, NULL, x FROM g WHERE NOT grouped)
SELECT business_id, attribute, part,
       CASE WHEN x <> 'None' THEN regexp_replace(regexp_replace(x, '^u?''', ''), '''$', '') END AS value
FROM r
"""
