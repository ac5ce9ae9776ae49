"""Tests for standard and strict PII masking. All names and addresses are fictitious."""

from __future__ import annotations

import random
import re

import pytest

from tests.support import assert_matches_sql, card, make_event, rows, write_source
from watchdesk.functions import addresses, names
from watchdesk.functions.names import PERSON_LABEL, RESIDENT_LABEL, SOLE_TRADER_LABEL
from watchdesk.privacy import keys, masking, queries
from watchdesk.privacy.strict import with_strict_masks
from watchdesk.runtime import create_local_dataframe
from watchdesk.sources.files import ParquetSource
from watchdesk.sqlfiles import load_statement

SHOP, FLAT = "Объект", "Квартира"


def masked(spark, transform, column, cases):
    """Map each ``(text, category)`` case to its transformed ``column`` value, using the text as name and address."""
    records = [(text, text, category) for text, category in cases]
    cards_df = transform(
        create_local_dataframe(
            spark, records, "naimobj string, adrobj string, kateg_name string"
        )
    )
    return {(row.naimobj, row.kateg_name): row[column] for row in cards_df.collect()}


def test_masks_names(spark):
    cases = {
        (None, FLAT): None,
        ("\xa0\t", SHOP): None,
        ("Иванов И.И.", " Квартира\xa0"): RESIDENT_LABEL,
        ("Гараж", "МХИГ"): RESIDENT_LABEL,
        ("ИП Сидоров", SHOP): SOLE_TRADER_LABEL,
        ("Типография", SHOP): SOLE_TRADER_LABEL,
        ("Магомедов А.Б.", SHOP): SOLE_TRADER_LABEL,
        ("Петров\xa0А.\tБ.", SHOP): PERSON_LABEL,
        ("Ёлкин А.Б.", None): PERSON_LABEL,
        ("А.Б. Петров", SHOP): "А.Б. Петров",
        ("ПЕТРОВ А.Б.", SHOP): "ПЕТРОВ А.Б.",
        ("Петров Иван Иванович", None): "Петров Иван Иванович",
        (" ООО  Ромашка\r\n", None): "ООО  Ромашка",
    }
    cases |= {
        (f"{stem.upper()} Петров А. Б.", SHOP): SOLE_TRADER_LABEL
        for stem in names.BUSINESS_STEMS
    }
    assert masked(spark, masking.with_masked_name, "object_name", cases) == cases


def test_normalizes_addresses(spark):
    expected_by_text = {
        None: None,
        "  ": "",
        "c.Ивановка,ул.Мира,5": "с. Ивановка, ул. Мира, 5",
        "\tГ\xa0 Энск , ул. Мира 12 ; этаж:2\n": "Г. Энск, ул. Мира 12; этаж: 2",
        "Энск ., 1": "Энск. , 1",
        "Самара": "С. амара",
        "ст.Озерная": "с. т. Озерная",
        "поселок Южный.": "пос. елок Южный.",
    }
    cases = {(text, SHOP): normalized for text, normalized in expected_by_text.items()}
    assert (
        masked(spark, masking.with_normalized_address, "normalized_address", cases)
        == cases
    )


def test_masks_addresses(spark):
    cases = {
        (None, SHOP): None,
        ("  ", FLAT): None,
        ("c.Ивановка,ул.Мира,5", SHOP): "с. Ивановка, ул. Мира",
        ("г  Энск , ул. Ленина 12", FLAT): "г. Энск, ***",
        ("г.Энск ул.Ленина 12/3", SHOP): "г. Энск, ул. Ленина",
        ("г.Энск, ул.8 Марта 15", SHOP): "г. Энск, ул. 8 Марта",
        ("пос.Южный", SHOP): "пос. Южный, ***",
        ("г.Энск,12", SHOP): "г. Энск, ***",
        ("г.Энск, ТЦ «Радуга»", SHOP): "г. Энск, ***",
        (",ул.Мира 1", None): ", ул. Мира",
        ("г.Энск, ул.Ленина д.5", SHOP): "г. Энск, ул. Ленина д. 5",
        ("Ленина 5 кв.3", FLAT): "Ленина 5, ***",
    }
    cases |= {
        (f"Энск {marker}.Мира(двор)", SHOP): f"Энск, {marker}. Мира"
        for marker in addresses.STREET_MARKERS
    }
    assert masked(spark, masking.with_masked_address, "address", cases) == cases


FRAGMENTS = [
    *" \t\n\xa0 .,;:-/(«'1٣cCсСгПя",
    "ул",
    "кв.",
    "пос",
    "ст",
    "Мира",
    "Ёж",
    "А.",
    "Б.",
    "ип",
    "маг",
]


@pytest.mark.parametrize("seed", range(3))
def test_masking_matches_sql_on_random_text(spark, tmp_path, seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)]
    cards = [
        card(1, i, naimobj=text, adrobj=text, kateg=i % 3)
        for i, text in enumerate(texts)
    ]
    source_dir = write_source(tmp_path, defobj=cards)
    assert_matches_sql(
        queries.mask_names(spark, source_dir),
        load_statement("masked_names"),
        source_dir,
    )
    assert_matches_sql(
        queries.split_addresses(spark, source_dir),
        load_statement("address_parts"),
        source_dir,
    )


def test_strict_name_masking(spark):
    person_names = [
        "А.Б. Петров",
        "ПЕТРОВ А.Б.",
        "шмидт а. б.",
        "Шмидт A.Б.",
        "Шмидт А.Б",
        "Шмидт Ян Янович",
        "Петрова",
    ]
    company_names = [
        "ООО Ромашка",
        "Магазин «Малина»",
        "маг. Ромашка",
        "МБОУ лицей Радуга",
        "Аптека №5 Юг",
        "Склад 4 Норд",
    ]
    company_names += ["Зюйд-Сервис", "ПАО Нордбанк"]
    cases = {
        (name, SHOP): PERSON_LABEL
        for name in [*person_names, "Шмидт Ян Ал", "Гараж Петров"]
    }
    ambiguous_names = [
        "Шмидт Анна",
        "Анна Черных",
        "ТОЛСТОЙ ЛЕВ",
        "«Петров Иван»",
        "Петрoв Иван",
        "Гараж Петрoв",
        "Шмидт",
    ]
    cases |= {
        (name, SHOP): PERSON_LABEL
        for name in [*ambiguous_names, "Гараж Шмидт Анна", "Офис «Анна Черных»"]
    }
    cases |= {(name, SHOP): name for name in company_names}
    cases |= {
        ("Кафе «Юг» Шмидт Ян Янович", SHOP): SOLE_TRADER_LABEL,
        ("ООО Ромашка", None): RESIDENT_LABEL,
        (" ", None): None,
    }
    assert masked(spark, with_strict_masks, "object_name", cases) == cases


def test_strict_address_masking(spark):
    cases = {
        (" ", SHOP): None,
        ("г.Энск, ул.Ленина д.5", SHOP): "г. Энск, ул. Ленина",
        ("Самара УЛИЦА Мира дом 1", SHOP): "Самара, УЛИЦА Мира",
        ("г.Энск, кв.17", SHOP): "г. Энск, ***",
        ("г.Энск, улица 8 Марта", SHOP): "г. Энск, ***",
        ("г.Энск, ул.Ленина 5", None): "г. Энск, ***",
        ("г.Энск Ленина 5 кв.3", FLAT): "г. Энск, ***",
        ("с.Энское рынок «Юг», 3", FLAT): "с. Энское, ***",
        ("Ленина 5 кв.3", FLAT): "***, ***",
        ("ул.Ленина, 5", FLAT): "***, ***",
        ("ул.Ленина, 5", SHOP): "***, ул. Ленина",
        ("г.Энск, ул. Мира Петров А. Б", SHOP): "г. Энск, ул. Мира",
        ("г.Энск Петров А.Б., ул. Мира", SHOP): "г. Энск, ул. Мира",
        ("г. Кляпшанск Цвендылская", FLAT): "г. Кляпшанск, ***",
        ("Цвендылская, 5", FLAT): "***, ***",
    }
    assert masked(spark, with_strict_masks, "address", cases) == cases


def test_strict_masking_removes_pii_and_preserves_most_company_names(spark, data_dir):
    sample_dir = f"{data_dir}/sf0.1"
    standard_names = {
        row[:2]: row[2] for row in rows(queries.mask_names(spark, sample_dir))
    }
    strict_rows = rows(queries.mask_objects_strict(spark, sample_dir))
    assert [row[:2] for row in strict_rows] == sorted(standard_names)
    for grp, mdm, name, address in strict_rows:
        assert not re.search(r"\d", address or "")
        assert not re.search(r"\b\w\.\s*\w\b|ович", name or "")
        assert name != names.RESIDENT_LABEL or re.fullmatch(
            r"(\w+\.? [\w-]+|\*\*\*), \*\*\*", address or "***, ***"
        )
        assert name in names.MASK_LABELS or name == standard_names[grp, mdm]
    company_names = [
        name
        for *key, name, _ in strict_rows
        if re.fullmatch(r"\w+ «\w+»", standard_names[tuple(key)] or "")
    ]
    assert (
        sum(name not in names.MASK_LABELS for name in company_names)
        > 0.8 * len(company_names)
        > 0
    )


@pytest.fixture
def keyed_source(spark, tmp_path):
    events = [
        make_event(1, "2000-01-01", (244, 80)),
        make_event(2, None, (982, 83)),
        make_event(3, None, (None, 1)),
    ]
    return ParquetSource(
        spark,
        write_source(tmp_path / "source", defobj=[card(244, 80)], event_data=events),
    )


def test_pseudonymize_preserves_all_rows_and_drops_raw_keys(
    spark, keyed_source, tmp_path
):
    keys.pseudonymize(keyed_source, str(tmp_path / "copies"))
    events_df = spark.read.parquet(str(tmp_path / "copies" / "event_data.parquet"))
    assert events_df.columns == ["eventid", "dttm", "object_id_anon", "messlow"]
    assert rows(events_df, "eventid", "object_id_anon") == [
        (1, "84547fa9"),
        (2, "84547fa9"),
        (3, "unknown_id"),
    ]


def test_rekey_resolves_hash_collisions_without_leaking_salt_or_old_keys(
    spark, keyed_source, tmp_path
):
    salt = "made-up-for-this-test"
    id_map = keys.rekey(keyed_source, str(tmp_path / "copies"), salt)
    assert rows(id_map, "object_id_anon", "card_rows") == [
        ("84547fa9", 0),
        ("84547fa9", 1),
        ("unknown_id", 0),
    ]
    for table in keys.KEYED_TABLES:
        output_dir = tmp_path / "copies" / f"{table}.parquet"
        assert {"grp", "mdm", "object_id_anon"}.isdisjoint(
            spark.read.parquet(str(output_dir)).columns
        )
        assert all(
            salt.encode() not in file.read_bytes() for file in output_dir.iterdir()
        )
    with pytest.raises(ValueError, match="salt"):
        keys.rekey(keyed_source, str(tmp_path / "unsalted"), "")
