"""Tests for connected components, fuzzy name matching and probabilistic linkage. All person records are synthetic."""

import itertools
import math
import random
from collections import Counter
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from listwright.operators import components, near_names
from listwright.plans.duplicates import jobs
from listwright.sources.contact_tables import CONSUMER_LISTS, PROFILES, load
from tests.comparison import rows

PERSON_SCHEMA = (
    "id int, first_name string, last_name string, zip5 string, address string, "
    "email_address string, phone_number string, date_of_birth date"
)


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def test_connected_components_on_chain_star_and_random_edges(table, as_if_large):
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(600)]
    star_edges = [(1500, n) for n in range(1000, 1700)]
    random_edges = [
        (rng.randrange(2000, 2800), rng.randrange(2000, 2800)) for _ in range(400)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *star_edges[:5], (2900, 2900)]
    actual = components.connected_components(
        table("node int", *range(3000)), table("a int, b int", *edges)
    )
    assert rows(actual) == reference_connected_components(range(3000), edges)


def test_shared_value_produces_star_graph_instead_of_all_pairs(spark):
    nodes = spark.range(1000).select(
        col("id").alias("node"), when(col("id") < 900, "shared").alias("value")
    )
    assert components.link_by_shared_values(nodes).filter("a <> b").count() == 899


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.fixture(
    params=[100, 2, 0],
    ids=["no_block_crowded", "some_blocks_crowded", "every_block_crowded"],
)
def any_crowding(request, monkeypatch):
    monkeypatch.setattr(near_names, "MAX_COMPARISONS", request.param)


def test_near_name_matches_agree_with_brute_force(table, as_if_large, any_crowding):
    names = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("a?😀", repeat=size)
    ]
    people = [(first, last, "01234") for first in names for last in ("b", "bb", "cd")]
    rng = random.Random(2)
    contacts = rng.sample(people, 70)
    profiles = rng.sample(people, 50)
    expected = [
        (
            contact_id,
            profile_id,
            "last_name" if contact[0] == profile[0] else "first_name",
        )
        for contact_id, contact in enumerate(contacts)
        for profile_id, profile in enumerate(profiles)
        if contact not in profiles
        and edit_distance(contact[0], profile[0])
        + edit_distance(contact[1], profile[1])
        == 1
    ]

    def build_df(id_column, identities):
        schema = f"{id_column} int, first_name string, last_name string, zip5 string"
        return table(
            schema, *[(row_id, *person) for row_id, person in enumerate(identities)]
        )

    assert (
        rows(
            near_names.near_name_matches(
                build_df("c", contacts), build_df("p", profiles), "c", "p"
            )
        )
        == expected
    )


def test_near_name_matches_handle_duplicate_ids_and_missing_values(table, any_crowding):
    schema = "first_name string, last_name string, zip5 string"
    ann = (1, " ANN", "lee", "19901")
    contacts = [
        ann,
        ann,
        (1, "anna", "lee", "19901"),
        (2, "anne", "lee", "19901"),
        (None, "anne", "le", "19901"),
    ]
    contacts += [
        (3, None, "lee", "19901"),
        (3, "", "lee", "19901"),
        (3, "bo", "ray", "00000"),
        (3, "bo", "ray", None),
    ]
    anne = (7, "Anne", "Lee ", "19901")
    profiles = [
        anne,
        anne,
        (7, "anna", "lee", "19901"),
        (None, "an", "lee", "19901"),
        (8, "x", "lee", "19901"),
    ]
    profiles += [
        (9, "bob", "ray", "00000"),
        (9, "bob", "ray", None),
        (9, "ann", None, "19901"),
    ]
    contacts = table(f"c int, {schema}", *contacts)
    profiles = table(f"p int, {schema}", *profiles)
    expected = [(None, 7, "last_name"), (1, None, "first_name"), (1, 7, "first_name")]
    assert rows(near_names.near_name_matches(contacts, profiles, "c", "p")) == expected


def test_only_oversized_blocks_are_expanded_into_patterns(table):
    schema = "first_name string, last_name string, zip5 string"
    oversized_block = [
        (row_id, f"a{row_id:03}", "lee", "19901") for row_id in range(500)
    ]
    profiles = table(f"p int, {schema}", *oversized_block, (500, "bob", "ray", "19901"))
    contacts = table(
        f"c int, {schema}", (1, "b123", "lee", "19901"), (2, "rob", "ray", "19901")
    )
    with patch.object(
        near_names, "_one_typo_apart", wraps=near_names._one_typo_apart
    ) as pattern_match_spy:
        matches = near_names.near_name_matches(contacts, profiles, "c", "p")
    assert rows(matches) == [(1, 123, "first_name"), (2, 500, "first_name")]
    assert rows(pattern_match_spy.call_args.args[0].groupBy("other_name").count()) == [
        ("lee", 501)
    ]


def generate_household_records(rng, num_households):
    """Yield records for couples sharing a surname, address and phone, with typos, initials, moves and missing values."""

    def random_word():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        )

    def random_address():
        return (
            f"{rng.randrange(1, 60):05}",
            f"{rng.randrange(1, 999)} {random_word()} St",
        )

    def random_phone():
        return f"0555{rng.randrange(10**6):06}"

    def add_noise(name):
        index = rng.randrange(len(name))
        return rng.choices(
            [name, name.upper(), name[:index] + name[index + 1 :]], [7, 2, 1]
        )[0]

    first_names = [random_word() for _ in range(80)]
    last_names = [random_word() for _ in range(150)]
    for household_id in range(num_households):
        last = rng.choice(last_names)
        old_address = random_address()
        new_address = random_address()
        landline = random_phone()
        for first in rng.sample(first_names, 2):
            email = f"{random_word()}{household_id}@mail.example"
            mobile = random_phone()
            dob = date.fromordinal(rng.randint(700_000, 730_000))
            for _ in range(rng.randint(1, 5)):
                details = [
                    rng.choice([email, email, None]),
                    rng.choice([mobile, mobile, landline, "0000000000"]),
                ]
                name = first[0] + "." if rng.random() < 0.05 else add_noise(first)
                address = new_address if rng.random() < 0.15 else old_address
                yield (household_id, first), (
                    name,
                    add_noise(last),
                    *address,
                    *details,
                    rng.choice([dob, date(1970, 1, 1)]),
                )


def count_cluster_pairs(labels):
    return sum(math.comb(size, 2) for size in Counter(labels).values())


def create_people_df(table, records):
    return table(
        PERSON_SCHEMA, *[(row_id, *record) for row_id, record in enumerate(records)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_linkage_job_assigns_every_record_to_a_cluster(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    linked_records = jobs.probabilistic_identity_linkage(spark, data_dir).collect()
    tables = {name: load(spark, data_dir, name) for name in (*CONSUMER_LISTS, PROFILES)}
    source_ids = {
        (name, str(row[0]))
        for name, df in tables.items()
        for row in df.select(df[0]).collect()
    }
    assert {
        (record.table_name, record.source_id) for record in linked_records
    } == source_ids
    cluster_sizes = Counter(record.person_key for record in linked_records)
    for record in linked_records:
        assert record.person_records == cluster_sizes[record.person_key]
        assert (
            record.match_probability is None
            if record.person_records == 1
            else 0.9 <= record.match_probability <= 1
        )
