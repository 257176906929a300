"""Column expressions over delivery file names and paths.

A delivery file is named ``<table>[_<seq>]_<yyyymmdd>.csv``. The date is
always the final eight digits and must be a real calendar date; the table is
what precedes the optional sequence number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the file that carries supplied key/token pairs instead of table data.
MAPPING_FEED_NAME = "contract_uid_mapping_table.csv"
# Suffixes of uploads that are still in progress.
PARTIAL_SUFFIXES = (".filepart", ".tmp")
DATA_SUFFIX = ".csv"

# <table>[_<seq>]_<yyyymmdd> with the table taking as little as possible.
_BASE_PATTERN = "^(.+?)(?:_([0-9]+))?_([0-9]{8})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def is_partial(name: Column | str) -> Column:
    n = _col(name)
    return n.endswith(PARTIAL_SUFFIXES[0]) | n.endswith(PARTIAL_SUFFIXES[1])


def is_data_file(name: Column | str) -> Column:
    """A data delivery: ends in ``.csv`` and is not the mapping feed. Case matters."""
    n = _col(name)
    return n.endswith(DATA_SUFFIX) & (n != F.lit(MAPPING_FEED_NAME))


def arrival_kind(name: Column | str) -> Column:
    """``partial``, ``mapping``, ``data`` or ``other``; partial is checked first."""
    n = _col(name)
    return (
        F.when(is_partial(n), "partial")
        .when(n == F.lit(MAPPING_FEED_NAME), "mapping")
        .when(n.endswith(DATA_SUFFIX), "data")
        .otherwise("other")
    )


def delivery_base(name: Column | str) -> Column:
    """The name without its ``.csv`` suffix (NULL when it has none)."""
    n = _col(name)
    return F.when(n.endswith(DATA_SUFFIX), n.substr(F.lit(1), F.length(n) - len(DATA_SUFFIX)))


def _date_digits(base: Column) -> Column:
    return F.when(base.rlike(_BASE_PATTERN), F.regexp_extract(base, _BASE_PATTERN, 3))


def file_date(name: Column | str) -> Column:
    """The final ``_yyyymmdd`` of a data file's base name as a date, NULL if absent or unreal."""
    digits = _date_digits(delivery_base(name))
    return F.try_to_date(digits, "yyyyMMdd")


def table_name(name: Column | str) -> Column:
    """The table of a data file, NULL when the name has no valid date."""
    base = delivery_base(name)
    return F.when(file_date(name).isNotNull(), F.regexp_extract(base, _BASE_PATTERN, 1))


def name_stem(name: Column | str) -> Column:
    """A file's name without ``.csv``, ``_<seq>`` and ``_<yyyymmdd>``, whether or not the date is real."""
    return F.regexp_replace(_col(name), r"(?:(?:_[0-9]+)?_[0-9]{8})?\.csv$", "")


def sequence_number(name: Column | str) -> Column:
    """The optional ``_<seq>`` before the date, as a bigint; NULL when absent or undated."""
    base = delivery_base(name)
    seq = F.regexp_extract(base, _BASE_PATTERN, 2)
    return F.when(file_date(name).isNotNull() & (seq != ""), seq.try_cast("bigint"))


def year_string(date: Column | str) -> Column:
    return F.date_format(_col(date), "yyyy")


def month_string(date: Column | str) -> Column:
    return F.date_format(_col(date), "MM")


def destination(container: Column | str, table: Column | str, date: Column | str, base: Column | str) -> Column:
    """``<container>/<table>/<yyyy>/<mm>/<base>/``; NULL when any part is NULL."""
    d = _col(date)
    return F.concat(
        _col(container), F.lit("/"), _col(table), F.lit("/"), year_string(d), F.lit("/"),
        month_string(d), F.lit("/"), _col(base), F.lit("/"),
    )


def trigger_path(table: Column | str, base: Column | str) -> Column:
    """``trigger/<table>/<base>.trigger``, the ready marker of a published delivery."""
    return F.concat(F.lit("trigger/"), _col(table), F.lit("/"), _col(base), F.lit(".trigger"))
