"""JSON pet documents held one per row in a text column.

Each body is one JSON object with a ``pets`` array of records. The declared schema keeps every leaf as
text, so a number keeps its JSON source text (``2016`` gives ``'2016'``, ``1.50`` gives ``'1.50'``), and unlisted
keys are dropped. Parsing is strict: a body that is not exactly one valid JSON object, or a ``favFoods`` that is
not an array, fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PET_FIELDS = ("name", "species", "birthYear", "photo")

PET_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("favFoods", T.ArrayType(T.StringType())),
        T.StructField("birthYear", T.StringType()),
        T.StructField("photo", T.StringType()),
    ]
)
PET_DOCUMENT = T.StructType([T.StructField("pets", T.ArrayType(PET_RECORD))])

STRICT_JSON = {
    "mode": "FAILFAST",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


# Everything up to the next number outside strings, then that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*+)'


def _one_object(body: Column) -> Column:
    """True for one JSON object and for null; anything else fails the task.

    ``from_json`` stops reading after the first value, so the body is read as the content of an array.
    """
    inside = F.from_json(F.concat(F.lit("["), body, F.lit("\n]")), "array<struct<pets:string>>", STRICT_JSON)
    failure = F.raise_error(F.lit("a pet document must be one JSON object")).cast("boolean")
    return F.when(body.isNull() | ((F.size(inside) == 1) & inside[0].isNotNull()), F.lit(True)).otherwise(failure)


def parse_pet_documents(docs: DataFrame, body: str = "body", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``*keep, pets``: the parsed pets array of each body (null without a pets key, or without a body)."""
    # Spark would rewrite numbers in its own form, so they are read as strings.
    quoted = F.regexp_replace(F.col(body), _NEXT_NUMBER, '$1"$2"')
    parsed = F.from_json(quoted, PET_DOCUMENT, STRICT_JSON)
    return docs.where(_one_object(F.col(body))).select(*keep, parsed.getField("pets").alias("pets"))
