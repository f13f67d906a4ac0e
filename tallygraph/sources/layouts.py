"""Record layouts for parsing raw text files into typed records.

The input is a batch or streaming DataFrame of ``line_id, file_name, line``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions import parsing

BLANK = "blank"
SHORT = "short"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class Field:
    """A column parsed by ``read`` from the field at ``position``, or from the whole field array if that is None."""

    name: str
    position: int | None
    read: Callable[[Column], Column] = parsing.verbatim
    required: bool = True

    def value(self, fields: Column) -> Column:
        """Return the parsed value, or null if the field is missing or malformed."""
        return self.read(
            fields if self.position is None else F.get(fields, self.position)
        ).alias(self.name)


@dataclass(frozen=True)
class Layout:
    """A text file format: how to split each line and which fields a valid line requires."""

    table: str
    split: Callable[[Column], Column]
    fields: tuple[Field, ...]
    ignored_problems: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.fields]

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and ``problem``: blank, short, bad_number, or null for a valid line."""
        required_fields = [field for field in self.fields if field.required]
        min_field_count = 1 + max(field.position or 0 for field in required_fields)
        fields = F.col("_fields")
        problem = (
            F.when(
                reduce(and_, (F.isnotnull(field.name) for field in required_fields)),
                None,
            )
            .when(F.trim("line") == "", BLANK)
            .when(F.array_size(fields) < min_field_count, SHORT)
            .otherwise(BAD_NUMBER)
        )
        return (
            lines.withColumn("_fields", self.split(F.col("line")))
            .select("*", *(field.value(fields) for field in self.fields))
            .select(*lines.columns, *self.columns, problem.alias("problem"))
        )

    def records(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Return ``line_id`` and the typed columns of valid lines. With ``strict``, an invalid line fails the job."""
        record = F.when(
            F.isnull("problem"), F.array(F.struct("line_id", *self.columns))
        )
        if strict:
            location = F.concat_ws(", line ", "file_name", "line_id")
            message = F.format_string(
                "Bad line in %s (%s): %s", location, "problem", "line"
            )
            record = record.when(self._is_bad(), F.raise_error(message))
        # Use a generator instead of a filter, since predicate pushdown would duplicate the parsing. Downstream
        # filters cannot be pushed below the generator either, so the strict check sees every line.
        return self.classify(lines).select(F.inline(record))

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines as ``line_id, file_name, line, problem``."""
        reject = F.struct("line_id", "file_name", "line", "problem")
        return self.classify(lines).select(
            F.inline(F.when(self._is_bad(), F.array(reject)))
        )

    def _is_bad(self) -> Column:
        return F.isnotnull("problem") & ~F.col("problem").isin(*self.ignored_problems)


def _split_on(separator: str) -> Callable[[Column], Column]:
    return partial(parsing.split_fields, separator=separator)


def _extract_neighbor_ids(ids: Column) -> Column:
    return F.when(F.forall(ids, F.isnotnull), F.slice(ids, 2, F.array_size(ids)))


def _parse_padded_long(text: Column) -> Column:
    return parsing.to_long(parsing.trim_controls(text))


RATINGS = Layout(
    "rating_lines",
    _split_on("\t"),
    (
        Field("user_id", 0, parsing.to_long),
        Field("item_id", 1, parsing.to_long),
        Field("rating", 2, parsing.to_double),
    ),
)
TIMED_RATINGS = replace(
    RATINGS,
    fields=(*RATINGS.fields, Field("rated_at", 3, parsing.to_instant, required=False)),
)
RATING_TEXTS = replace(RATINGS, fields=(Field("rating", 2),))
ITEM_NAMES = Layout(
    "item_name_lines",
    _split_on("|"),
    (Field("item_id", 0, parsing.to_long), Field("item_name", 1)),
)
PURCHASES = Layout(
    "purchase_lines",
    _split_on(","),
    (Field("customer_id", 0, parsing.to_long), Field("amount", 2, parsing.to_money)),
)
PEOPLE = Layout(
    "people_lines",
    _split_on(","),
    (
        Field("first_name", 1),
        Field("age", 2, parsing.to_long),
        Field("num_friends", 3, parsing.to_long),
    ),
)
WEATHER = Layout(
    "weather_lines",
    _split_on(","),
    (
        Field("station_id", 0),
        Field("entry_type", 2),
        Field("tenths", 3, parsing.to_double),
    ),
)
ADJACENCY = Layout(
    "adjacency_lines",
    parsing.to_longs,
    (Field("node_id", 0), Field("neighbors", None, _extract_neighbor_ids)),
)
NODE_NAMES = Layout(
    "node_name_lines",
    _split_on('"'),
    (
        Field("node_id", 0, _parse_padded_long),
        Field("node_name", 1, parsing.trim_controls),
    ),
    ignored_problems=(BLANK, SHORT),
)
