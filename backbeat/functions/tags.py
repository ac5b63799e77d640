"""Reading the tag list out of a raw artist-info response body.

The body is parsed once into a VARIANT (``try_parse_json``), which keeps the
difference between a missing key, a JSON null, a lone object and a list, and
never raises on malformed text. Text after the document makes a body invalid; of
repeated keys the last counts. ``artist.tags.tag`` may be a list of tag
objects or a single object; a single object counts as a list of one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How many tags of a response become genres, in response order.
TAGS_KEPT = 5

STATUS_OK = "ok"
STATUS_NO_TAGS = "no_tags"
STATUS_NOT_FOUND = "not_found"
STATUS_ERROR = "error"


def _kind(v: Column) -> Column:
    """Top-level type of a variant: OBJECT..., ARRAY..., STRING, VOID, ... or null."""
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def parse_document(body: Column) -> Column:
    """The body as a VARIANT, or null unless it is exactly one JSON document.

    The parser stops at the end of the first document. The body is therefore parsed
    as the first of two list items, of which the second, its own hash, must follow.
    """
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n,"), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "long") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def allow_repeated_keys(df: DataFrame) -> None:
    """Let the session's JSON parser take objects that repeat a key."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


class TagBody:
    """Column expressions over one response body column.

    Use ``with_parsed`` first: it parses each body once into helper columns,
    which the other expressions then read, instead of re-parsing the text
    for every field.
    """

    DOC, ARTIST, TAGS, TAG, TAG_LIST = "_doc", "_artist", "_tags", "_tag", "_tag_list"
    HELPERS = (DOC, ARTIST, TAGS, TAG, TAG_LIST)

    def __init__(self, body: Column):
        self.body = body
        self.doc = F.col(self.DOC)
        self.artist = F.col(self.ARTIST)
        self.tags = F.col(self.TAGS)
        self.tag = F.col(self.TAG)
        self.tag_list = F.col(self.TAG_LIST)

    def with_parsed(self, df: DataFrame) -> DataFrame:
        """Add the helper columns (drop them with ``drop(*TagBody.HELPERS)``)."""
        allow_repeated_keys(df)
        df = df.withColumn(self.DOC, parse_document(self.body))
        df = df.select(
            "*",
            F.try_variant_get(self.doc, "$.artist", "variant").alias(self.ARTIST),
            F.try_variant_get(self.doc, "$.artist.tags", "variant").alias(self.TAGS),
            F.try_variant_get(self.doc, "$.artist.tags.tag", "variant").alias(self.TAG),
        )
        kind = _kind(self.tag)
        as_list = (
            F.when(self.tag.isNull() | (kind == "VOID"), F.array().cast("array<variant>"))
            .when(kind.startswith("ARRAY"), F.try_variant_get(self.tag, "$", "array<variant>"))
            .otherwise(F.array(self.tag))
        )
        return df.withColumn(
            self.TAG_LIST, F.when(_is_object(self.artist) & _is_object(self.tags), as_list)
        )

    @property
    def is_json(self) -> Column:
        """True for any well-formed JSON document, false otherwise, null for null."""
        return F.when(self.body.isNotNull(), parse_document(self.body).isNotNull())

    def tag_names(self) -> Column:
        """Each tag's name when it is an object with a string name, else null."""
        return F.transform(
            self.tag_list,
            lambda e: F.when(_has_string_name(e), F.try_variant_get(e, "$.name", "string")),
        )

    def status(self) -> Column:
        first = F.slice(self.tag_list, 1, TAGS_KEPT)
        bad_tag = F.exists(first, lambda e: ~_has_string_name(e))
        return (
            F.when(~_is_object(self.doc), F.lit(STATUS_ERROR))
            .when(~_is_object(self.artist) | self.tags.isNull(), F.lit(STATUS_NOT_FOUND))
            .when(~_is_object(self.tags), F.lit(STATUS_ERROR))
            .when(F.size(self.tag_list) == 0, F.lit(STATUS_NO_TAGS))
            .when(bad_tag, F.lit(STATUS_ERROR))
            .otherwise(F.lit(STATUS_OK))
        )

    def genres(self, status: Column) -> Column:
        """First five tag names lower-cased (not trimmed) for ok responses, else []."""
        first = F.slice(self.tag_list, 1, TAGS_KEPT)
        names = F.transform(first, lambda e: F.lower(F.try_variant_get(e, "$.name", "string")))
        return F.when(status == STATUS_OK, names).otherwise(F.array().cast("array<string>"))


def _has_string_name(e: Column) -> Column:
    return _is_object(e) & F.coalesce(
        _kind(F.try_variant_get(e, "$.name", "variant")) == "STRING", F.lit(False)
    )
