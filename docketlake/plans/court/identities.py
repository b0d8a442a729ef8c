"""Entity resolution: identify the parties that refer to the same firm or person.

Names and addresses are normalized, and parties that match on both form one *record*. Two records are
linked if
- they are firms with the same name, since a firm can have offices in many locations;
- they are people with the same name who share a street address or a ZIP code;
- they have the same name and street address, and one is a firm and the other might be;
- they have the same name, one has no address, and the name maps to a single firm or location; or
- they have the same address and their names differ by a single typo.

A party is classified as a firm if it is listed as an organization or has a legal suffix, and as a definite
person if its name is written surname first or has a generational suffix such as Jr.

An identity is a connected component of linked records. Each rule assigns blocking keys to records, and a
record is linked only to the first one with the same key, which avoids pairwise comparisons. Record ids and
keys are 64-bit hashes, whose collision rate is far below the error rate of the matching rules.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    some,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
    xxhash64,
)

from docketlake.functions.text import parse_zip5, null_if_missing, normalize_text
from docketlake.operators.frames import materialize, union_all, with_group_aggregates
from docketlake.operators.graph import connected_components

LEGAL_SUFFIXES = (
    "LLC|LC|LLP|LP|INC|INCORPORATED|CORP|CORPORATION|CO|COMPANY|LTD|LIMITED|PLLC|PC|PLC"
)
# National and professional associations. Na and Pa are also personal names, so only the dotted forms indicate a firm.
DOTTED_LEGAL_SUFFIXES = "NA|PA"
GENERATIONAL_SUFFIXES = "JR|SR|II|III|IV"
STREET_ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "DRIVE": "DR",
    "LANE": "LN",
    "BOULEVARD": "BLVD",
}

# A one-character difference counts as a typo only if at least this fraction of the name is unchanged.
NAME_SIMILARITY_THRESHOLD = 0.85

_ACCENTED = "".join(
    char
    for char in map(chr, range(0xC0, 0x180))
    if len(unicodedata.normalize("NFD", char)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", char)[0] for char in _ACCENTED)


def _normalize_text(text: Column) -> Column:
    """Strip accents and punctuation from upper-case text."""
    is_ascii = octet_length(text) == length(text)
    unaccented = when(is_ascii, text).otherwise(
        translate(text, f"{_ACCENTED}ØŁ", f"{_UNACCENTED}OL")
    )
    expanded = replace(regexp_replace(unaccented, "[.'’]", ""), lit("&"), lit(" AND "))
    return trim(regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))


def _remove_spaces(text: Column) -> Column:
    return replace(text, lit(" "))


def _extract_mentions(parties_by_side: Mapping[str, DataFrame]) -> DataFrame:
    """Union the party tables into one row per mention, dropping parties without a name."""
    cleaned_columns = {
        name: null_if_missing(trim(name))
        for name in ("org_name", "name", "address", "address_ln1")
    }
    all_parties = union_all(
        df.withColumn("side", lit(side)) for side, df in parties_by_side.items()
    )
    named_parties = all_parties.withColumns(cleaned_columns).dropna(
        "all", subset=["org_name", "name"]
    )
    return named_parties.select(
        "side",
        "row_id",
        normalize_text(coalesce("org_name", "name")).alias("party_name"),
        normalize_text(coalesce("address", "address_ln1")).alias("address"),
        parse_zip5(trim("zip")).alias("zip5"),
        isnotnull("org_name").alias("is_organization"),
    )


def _add_normalized_columns(mentions: DataFrame) -> DataFrame:
    """Add the normalized name and street columns used for matching, and the ``record`` hash derived from them."""
    name = col("party_name")
    has_legal_suffix = col("words").rlike(rf" ({LEGAL_SUFFIXES})\z") | name.rlike(
        r"[ ,][NP]\.A\.?\z"
    )
    firm_base_name = regexp_replace(
        "words", rf"\ATHE |(?: (?:{LEGAL_SUFFIXES}|{DOTTED_LEGAL_SUFFIXES})\b)++\z", ""
    )
    generation_pattern = rf",? ({GENERATIONAL_SUFFIXES})\.?(?=,|\z)"
    given_name_first = regexp_replace(
        regexp_replace(name, generation_pattern, ""), r"\A([^,]++),([^,]++)\z", "$2 $1"
    )
    reordered_name = concat_ws(
        " ", given_name_first, regexp_extract(name, generation_pattern, 1)
    )
    core_name = when(col("is_firm"), firm_base_name).otherwise(
        _normalize_text(col("in_speaking_order"))
    )
    street = _normalize_text(col("address"))
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        street = replace(street, lit(f" {word}"), lit(f" {abbreviation}"))
    return (
        mentions.withColumn("words", _normalize_text(name))
        .withColumn("is_firm", col("is_organization") | has_legal_suffix)
        .withColumn(
            "is_person", ~col("is_firm") & name.rlike(f",|{generation_pattern}")
        )
        .withColumn("in_speaking_order", reordered_name)
        .withColumns({"core": core_name, "street": street})
        .withColumn(
            "name_key",
            when(col("core") == "", name).otherwise(_remove_spaces(col("core"))),
        )
        .withColumn("street", null_if_missing("street"))
        .withColumn("record", xxhash64("name_key", "is_firm", "street", "zip5"))
    )


def _filter_multi_value_keys(
    df: DataFrame, key_columns: list[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Keep rows whose key has multiple distinct values of ``value_column``, and add the per-key aggregates.

    Most keys have only one value.
    """
    has_multiple_values = (F.min(value_column) != F.max(value_column)).alias(
        "is_shared"
    )
    return with_group_aggregates(
        df, key_columns, has_multiple_values, *aggregates
    ).filter("is_shared")


def _build_name_blocking_keys(variants: DataFrame) -> DataFrame:
    """Build the blocking keys that link records with the same normalized name."""
    is_firm = col("is_firm")
    firm_scope = lit("firm")
    office_scope = concat(lit("office "), "street")
    location = when(is_firm, firm_scope).otherwise(coalesce("zip5", "street"))
    is_unambiguous = F.min(location).eqNullSafe(F.max(location)) & ~(
        some(is_firm) & some("is_person")
    )
    candidates = _filter_multi_value_keys(
        variants, ["name_key"], "record", is_unambiguous.alias("is_one_party")
    )
    scopes = (
        when(col("is_one_party"), array(lit("anywhere")))
        .when(is_firm, array(firm_scope, office_scope))
        .otherwise(array("street", "zip5", when(~col("is_person"), office_scope)))
    )
    scoped = candidates.withColumn("scope", explode(array_compact(scopes)))
    return scoped.select(
        "record",
        xxhash64("scope").alias("place_hash"),
        xxhash64("name_key").alias("name_hash"),
    )


def _build_fuzzy_blocking_keys(variants: DataFrame) -> DataFrame:
    """Build blocking keys for similar names at one address: the full name and each single-character deletion.

    Two names share a key if they differ by one deletion, substitution or transposition. Tokens that distinguish
    relatives must match exactly: numbers, Roman numerals, generational suffixes and a person's given name.
    Each key is an XOR of (position, character) hashes, so cumulative XORs yield all keys of a name in time
    linear in its length.
    """
    exact_match_tokens = regexp_extract_all(
        "core", lit(rf"\d+|\b(?:[IVX]+|{GENERATIONAL_SUFFIXES})\b"), 0
    )
    given_name = when(col("is_firm"), "").otherwise(substring_index("core", " ", 1))
    with_address = variants.dropna(subset=["street", "zip5"])
    with_address = with_address.withColumn(
        "place_hash", xxhash64("street", "zip5", given_name, exact_match_tokens)
    )
    characters = (
        _filter_multi_value_keys(with_address, ["place_hash"], "name_key")
        .select(
            "record",
            "place_hash",
            explode(array("name_key", _remove_spaces(col("words")))).alias("form"),
        )
        .filter(length("form") - 1 >= NAME_SIMILARITY_THRESHOLD * length("form"))
        .distinct()
        .select(
            "record",
            "place_hash",
            xxhash64("form").alias("name"),
            posexplode(split("form", "")),
        )
    )
    name_window = Window.partitionBy("record", "place_hash", "name").orderBy("pos")
    running_window, full_window = (
        name_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    char_hash = xxhash64("pos", "col")
    shifted_hash = xxhash64(col("pos") - 1, "col")
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    keys = array(
        prefix_hash.bitwiseXOR(suffix_hash),
        when(col("pos") == 0, bit_xor(char_hash).over(full_window)),
    )
    keyed = characters.withColumn("keys", keys)
    return keyed.select(
        "record", "place_hash", explode("keys").alias("name_hash")
    ).dropna()


def resolve_identities(parties_by_side: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named party in each side's table, with its resolved identity.

    ``identity_name`` is the identity's most frequent spelling, ``identity_kind`` is ``firm`` or ``person``,
    and ``mentions`` is its row count.
    """
    mentions = materialize(_add_normalized_columns(_extract_mentions(parties_by_side)))
    variant_columns = [
        "record",
        "name_key",
        "street",
        "zip5",
        "party_name",
        "words",
        "core",
        "is_firm",
        "is_person",
    ]
    variants = materialize(mentions.groupBy(*variant_columns).count())
    blocking_keys = materialize(
        union_all(
            [_build_name_blocking_keys(variants), _build_fuzzy_blocking_keys(variants)]
        )
    )
    edges = _filter_multi_value_keys(
        blocking_keys,
        ["place_hash", "name_hash"],
        "record",
        F.min("record").alias("source"),
    )
    components = connected_components(edges.withColumnRenamed("record", "target")).toDF(
        "record", "identity_id"
    )

    def with_identity_id(df: DataFrame) -> DataFrame:
        return df.join(components, "record", "left").withColumn(
            "identity_id", coalesce("identity_id", "record")
        )

    identity_attributes = (
        with_identity_id(variants)
        .groupBy("identity_id", "party_name")
        .agg(F.sum("count").alias("count"), some("is_firm").alias("is_firm"))
        .groupBy("identity_id")
        .agg(
            min_by("party_name", struct(-col("count"), "party_name")).alias(
                "identity_name"
            ),
            when(some("is_firm"), "firm").otherwise("person").alias("identity_kind"),
            F.sum("count").alias("mentions"),
        )
    )
    mention_columns = ["side", "row_id", "party_name", "address", "zip5"]
    return (
        with_identity_id(mentions)
        .join(materialize(identity_attributes), "identity_id")
        .select(*mention_columns, *identity_attributes.columns)
    )
