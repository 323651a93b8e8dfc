"""Feed definitions: the raw fields of each feed and their mapping to table columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmill import schemas
from wattmill.functions.dates import parse_day, parse_month
from wattmill.functions.numbers import parse_amount, parse_count


@dataclass(frozen=True)
class Field:
    """Mapping from a raw record field to a table column. String fields have no parser."""

    name: str
    column: str
    parse: Callable[[Column], Column] | None = None

    def read(self, record: Column) -> Column:
        """Return the typed value, or null if the field is missing, null or unparseable."""
        raw_value = record[self.name]
        return self.parse(raw_value) if self.parse else raw_value

    def is_unreadable(self, record: Column) -> Column:
        """Check whether the field is non-null but cannot be parsed as the column's type."""
        return record[self.name].isNotNull() & self.read(record).isNull()


@dataclass(frozen=True)
class Feed:
    """Definition of a feed, including its target table and its input table of typed rows.

    ``key`` lists the business key columns, and ``keyed`` indicates whether that key is unique in
    the target table. ``energy`` names the column that holds the energy amount. ``essential`` lists
    the required (non-null) raw fields in validation order.
    """

    name: str
    table: str
    arrivals: str
    schema: StructType
    key: tuple[str, ...]
    keyed: bool
    energy: str
    fields: tuple[Field, ...]
    essential: tuple[str, ...]

    @property
    def typed_fields(self) -> list[Field]:
        """The fields that hold a date or a number."""
        return [field for field in self.fields if field.parse]

    def raw_key(self, record: Column) -> list[Column]:
        """Return the key fields of a raw record as unparsed strings."""
        return [record[field.name] for field in self.fields if field.column in self.key]

    def columns(self, record: Column) -> list[Column]:
        """Extract the table's columns from a raw record, parsing and renaming each field."""
        return [field.read(record).alias(field.column) for field in self.fields]


# Raw field names match the spelling used by the source feeds.
GENERATION = Feed(
    name="generation",
    table="fuel_generation",
    arrivals="generation_arrivals",
    schema=schemas.GENERATION,
    key=schemas.GENERATION_KEY,
    keyed=True,
    energy="value",
    fields=(
        Field("period", "period", parse_day),
        Field("respondent", "respondent"),
        Field("respondent-name", "respondent_name"),
        Field("fueltype", "fuel_type"),
        Field("type-name", "type_name"),
        Field("timezone", "timezone"),
        Field("value", "value", parse_amount),
        Field("value-units", "value_units"),
    ),
    essential=("period", "respondent", "fueltype", "value", "timezone"),
)
SALES = Feed(
    name="sales",
    table="retail_sales",
    arrivals="retail_arrivals",
    schema=schemas.SALES,
    key=schemas.SALES_KEY,
    keyed=False,
    energy="sales",
    fields=(
        Field("period", "period", parse_month),
        Field("stateid", "state_id"),
        Field("stateDescription", "state_desc"),
        Field("sectorid", "sector_id"),
        Field("sectorName", "sector_name"),
        Field("customers", "customers", parse_count),
        Field("price", "price", parse_amount),
        Field("revenue", "revenue", parse_amount),
        Field("sales", "sales", parse_amount),
        Field("customers-units", "customers_units"),
        Field("price-units", "price_units"),
        Field("revenue-units", "revenue_units"),
        Field("sales-units", "sales_units"),
    ),
    essential=("period", "stateid", "sectorid"),
)
FEEDS = (GENERATION, SALES)


def is_feed(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Check whether a row's ``feed`` column matches one of ``feeds``."""
    return F.col("feed").isin([feed.name for feed in feeds])


def by_feed(
    build_expr: Callable[[Feed], Column], feeds: Sequence[Feed] = FEEDS
) -> Column:
    """Choose an expression based on each row's ``feed`` column, so one scan covers all feeds."""
    return F.coalesce(
        *[F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in feeds]
    )
