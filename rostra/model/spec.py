"""Declarative table specs that drive the generic load and data quality operators."""

from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql.types import DataType, StringType, StructField, StructType


@dataclass(frozen=True)
class Range:
    """Numeric range constraint. A string bound refers to another column in the same row."""

    above: int | str | None = None
    at_least: int | str | None = None
    at_most: int | str | None = None


@dataclass(frozen=True)
class Field:
    """A column definition and its value constraints.

    ``default`` is a SQL literal. ``typed_in`` marks a numeric column that is ingested as a
    free-text string and parsed to ``type`` later.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    check: Range | None = None
    default: str | None = None
    typed_in: bool = False

    def named(self, name: str) -> "Field":
        return replace(self, name=name)

    def optional(self) -> "Field":
        return replace(self, required=False)

    def as_text(self) -> "Field":
        return replace(self, typed_in=True)

    def struct_field(self) -> StructField:
        # Spark's readers use this default for files that lack the column, never for a stored null.
        metadata = {} if self.default is None else {"EXISTS_DEFAULT": self.default}
        return StructField(
            self.name, StringType() if self.typed_in else self.type, True, metadata
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key constraints.

    The first column identifies rows in reports and, if ``keyed`` is set, is the primary key.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    keyed: bool = True
    generated_key: bool = False

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        return ((self.key,), *self.unique) if self.keyed else self.unique

    @property
    def schema(self) -> StructType:
        return StructType([column.struct_field() for column in self.fields])


@dataclass(frozen=True)
class ChangeKind:
    """The required and optional columns for one kind of change in a feed."""

    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeedSpec(TableSpec):
    """A raw change feed whose ``kind`` column gives each row's operation type."""

    kinds: dict[str, ChangeKind] = field(default_factory=dict)

    def columns_of(self, *kinds: str) -> list[str]:
        """Return the columns used by the given change kinds, in schema order."""
        used_columns = {"seq", "sent_at", "kind"}
        for kind in kinds:
            used_columns.update(self.kinds[kind].required, self.kinds[kind].optional)
        return [column for column in self.columns if column in used_columns]


class OnDelete(Enum):
    """Referential action applied to child rows when their parent row is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``columns`` of ``table`` to ``parent``. Key updates always cascade."""

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: OnDelete = OnDelete.RESTRICT

    @property
    def column(self) -> str:
        """The key's last and most specific column, which identifies it in reports."""
        return self.columns[-1]


@dataclass(frozen=True)
class NotNull:
    """A NOT NULL constraint on ``column`` of ``table``."""

    table: str
    column: str
