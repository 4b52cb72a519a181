"""Table definitions and schemas for the source, the raw layer and the marts."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
FLAG = ByteType()
COUNT = LongType()
PRICE = DecimalType(8, 2)
BALANCE = DecimalType(10, 2)
TEXT_LIST = ArrayType(TEXT)

LOADED_AT = "_loaded_at"
UPDATED_AT = "_updated_at"
MONTH_COLUMN = "year_month"
# The join key shared by purchases, reviews and sessions.
USER_GAME_KEY = ("user_id", "game_id")


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table in the source database. Tables loaded into the warehouse have the primary key ``id``."""

    name: str
    schema: StructType
    event_time: str | None = None
    # Sensitive or unused columns, which are never loaded from the source.
    not_loaded: tuple[str, ...] = ()

    @property
    def has_uuid(self) -> bool:
        return StructField("id", TEXT) in self.schema.fields

    @property
    def staging_schema(self) -> StructType:
        """The schema of the loaded columns, with booleans as 0/1 flags that can be summed."""
        return schema_of(
            **{
                field.name: FLAG if field.dataType == BooleanType() else field.dataType
                for field in self.schema
                if field.name not in self.not_loaded
            }
        )

    @property
    def raw_schema(self) -> StructType:
        return self.staging_schema.add(LOADED_AT, TIMESTAMP)

    @property
    def values(self) -> list[str]:
        """The loaded non-key columns, which can differ between versions of a record."""
        return [name for name in self.staging_schema.names if name != "id"]


GENRES = Table("genres", schema_of(id=LongType(), name=TEXT, slug=TEXT))
DEVELOPERS = Table(
    "developers", schema_of(id=TEXT, name=TEXT, country=TEXT, founded_at=DATE)
)
GAMES = Table(
    "games",
    schema_of(
        id=TEXT,
        title=TEXT,
        developer_id=TEXT,
        genre_id=LongType(),
        price=PRICE,
        release_date=DATE,
        platform=TEXT_LIST,
        is_active=BooleanType(),
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    not_loaded=("release_date", "created_at"),
)
USERS = Table(
    "users",
    schema_of(
        id=TEXT,
        username=TEXT,
        email=TEXT,
        country=TEXT,
        balance=BALANCE,
        registered_at=TIMESTAMP,
    ),
    event_time="registered_at",
    not_loaded=("email", "balance"),
)
PURCHASES = Table(
    "purchases",
    schema_of(
        id=TEXT,
        user_id=TEXT,
        game_id=TEXT,
        price_paid=PRICE,
        discount_pct=ShortType(),
        currency=TEXT,
        purchased_at=TIMESTAMP,
    ),
    event_time="purchased_at",
)
REVIEWS = Table(
    "reviews",
    schema_of(
        id=TEXT,
        user_id=TEXT,
        game_id=TEXT,
        rating=ShortType(),
        body=TEXT,
        is_positive=BooleanType(),
        created_at=TIMESTAMP,
    ),
    event_time="created_at",
    not_loaded=("body",),
)
SESSIONS = Table(
    "game_sessions",
    schema_of(
        id=TEXT,
        user_id=TEXT,
        game_id=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        duration_min=IntegerType(),
    ),
    event_time="started_at",
)


def _define_request_table(
    name: str, field_names: str, **type_overrides: DataType
) -> Table:
    """Define a table of insert requests, before defaults or constraints are applied. Fields default to strings."""
    payload_fields = dict.fromkeys(field_names.split(), TEXT) | type_overrides
    return Table(
        name,
        schema_of(
            request_id=LongType(), received_at=TIMESTAMP, target=TEXT, **payload_fields
        ),
        "received_at",
    )


REQUESTS = _define_request_table(
    "insert_requests",
    "user_id game_id price_paid discount_pct currency rating is_positive body event_at ended_at "
    "username email country balance",
)
CATALOG_REQUESTS = _define_request_table(
    "catalog_requests",
    "name country founded_at title developer_id genre_id price release_date platform is_active created_at updated_at",
    genre_id=LongType(),
    platform=TEXT_LIST,
)

CATALOG = (GENRES, DEVELOPERS, GAMES)
DIMENSIONS = (*CATALOG, USERS)
FACTS = (PURCHASES, REVIEWS, SESSIONS)
USERS_AND_FACTS = (USERS, *FACTS)
TABLES = (*DIMENSIONS, *FACTS)


def get_request_table(table: Table) -> Table:
    """Return the table that holds the insert requests for ``table``."""
    return CATALOG_REQUESTS if table in CATALOG else REQUESTS


@dataclass(frozen=True)
class Mart:
    """A fact table joined to its dimensions, one row per fact id, partitioned by month."""

    name: str
    fact: Table
    date: str
    measure: str
    schema: StructType


SALES_MART = Mart(
    "fact_purchases",
    PURCHASES,
    date="purchase_date",
    measure="price_paid",
    schema=schema_of(
        purchase_date=DATE,
        year_month=TEXT,
        user_id=TEXT,
        user_country=TEXT,
        game_id=TEXT,
        game_title=TEXT,
        genre_name=TEXT,
        developer_name=TEXT,
        platform=TEXT_LIST,
        price_paid=PRICE,
        discount_pct=ShortType(),
        currency=TEXT,
        _updated_at=TIMESTAMP,
        id=TEXT,
    ),
)
REVIEW_MART = Mart(
    "fact_reviews",
    REVIEWS,
    date="review_date",
    measure="rating",
    schema=schema_of(
        review_date=DATE,
        game_id=TEXT,
        game_title=TEXT,
        genre_name=TEXT,
        user_id=TEXT,
        user_country=TEXT,
        rating=ShortType(),
        is_positive=FLAG,
        _updated_at=TIMESTAMP,
        id=TEXT,
        year_month=TEXT,
    ),
)
SESSION_MART = Mart(
    "fact_sessions",
    SESSIONS,
    date="session_date",
    measure="duration_min",
    schema=schema_of(
        session_date=DATE,
        year_month=TEXT,
        user_id=TEXT,
        user_country=TEXT,
        game_id=TEXT,
        game_title=TEXT,
        genre_name=TEXT,
        duration_min=IntegerType(),
        _updated_at=TIMESTAMP,
        id=TEXT,
    ),
)
MARTS = (SALES_MART, REVIEW_MART, SESSION_MART)
