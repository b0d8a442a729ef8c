"""Deterministic buckets, fingerprints and ids that are stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    conv,
    lit,
    md5,
    regexp_replace,
    sha2,
    substring,
    to_json,
    unhex,
)

from docketlake.functions.text import as_column


def key_to_string(key: Column | str) -> Column:
    """Cast a key to string, replacing null with ``''``."""
    return coalesce(as_column(key).cast("string"), lit(""))


def sample_bucket(key: Column | str) -> Column:
    """Hash a key to a bucket from 0 to 99: the first 32 bits of the MD5 of its string form, modulo 100."""
    return (
        conv(substring(md5(key_to_string(key)), 1, 8), 16, 10).cast("bigint") % 100
    ).cast("int")


def _sha256_hex(values: tuple[Column | str, ...]) -> Column:
    strings = array(*[as_column(value).cast("string") for value in values])
    return sha2(to_json(strings), 256)


def fingerprint(*values: Column | str) -> Column:
    """Return an order-sensitive 32-byte hash of the values. Null is distinct from every string."""
    return unhex(_sha256_hex(values))


def derived_uuid(*values: Column | str) -> Column:
    """Derive a deterministic UUID from the values."""
    return regexp_replace(
        _sha256_hex(values), r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
