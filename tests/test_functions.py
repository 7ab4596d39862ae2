from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from runframe.functions import physics
from runframe.functions.labels import extract_quantity, extract_unit, format_label
from runframe.functions.student import two_sided_quantile
from runframe.functions.times import seconds_between
from runframe.operators.reshape import columns_between, conform_to_schema, rename
from runframe.settings import Settings
from tests.support import configured, make_df, collect_sorted


def eval_sql(spark, sql: str):
    return spark.sql(f"select {sql}").first()[0]


@pytest.mark.parametrize(
    ("freedom", "quantile"),
    [(1, 12.7062047362), (2, 4.3026527297), (9, 2.2621571628), (20, 2.0859634473)],
)
def test_student_t_quantiles_match_reference_values(freedom, quantile):
    assert two_sided_quantile(0.95, freedom) == pytest.approx(quantile, abs=1e-9)


@pytest.mark.parametrize(
    ("megapascals", "kelvin"), [(0.1, 372.755919), (1, 453.035632), (10, 584.149488)]
)
def test_saturation_temperature_matches_reference_values(spark, megapascals, kelvin):
    celsius = physics.saturation_temperature(
        f"{megapascals / physics.MEGAPASCALS_PER_PSI}d"
    )
    assert eval_sql(spark, physics.celsius_to_kelvin(celsius)) == pytest.approx(
        kelvin, abs=1e-6
    )


def test_fahrenheit_converts_to_celsius(spark):
    assert eval_sql(spark, physics.fahrenheit_to_celsius("200 + 12")) == pytest.approx(
        100
    )


def test_interpolation_clamps_to_endpoints_and_preserves_null(spark):
    knots = [(3.0, -5.0), (-1.0, 2.0), (1.0, 4.0)]
    for x in (-7.0, -1.0, 0.5, 1.0, 2.0, 3.0, 9.0):
        expected = np.interp(x, *zip(*sorted(knots), strict=True))
        assert eval_sql(
            spark, physics.piecewise_linear(f"{x}d", knots)
        ) == pytest.approx(expected)
    assert eval_sql(spark, physics.piecewise_linear("double(null)", knots)) is None


def test_labels_round_trip_quantity_and_unit(spark):
    pairs = [("q_s", "W/cm^2"), ("V", "V"), ("time", ""), ("a (b)", "c"), ("f(x)", "")]
    labels_df = make_df(
        spark, [{"label": format_label(*pair)} for pair in pairs], {"label": "string"}
    )
    parsed_df = labels_df.select(
        extract_quantity(col("label")), extract_unit(col("label"))
    )
    assert collect_sorted(parsed_df) == sorted(pairs)


def test_seconds_between_ignores_daylight_saving_time(spark):
    row = {"a": datetime(2024, 3, 31, 1, 30), "b": datetime(2024, 3, 31, 2, 30, 0, 1)}
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        df = make_df(spark, [row], dict.fromkeys(row, "timestamp_ntz"))
        assert df.select(seconds_between("b", "a")).first()[0] == -3600.000001


def test_conforms_to_schema_renames_and_selects_column_range(spark):
    df = spark.sql("select '2' as b, 1 as a, 0 as extra")
    conformed_df = conform_to_schema(
        df, {"a": "double", "odd `name`.": "string", "b": "bigint"}
    )
    assert collect_sorted(conformed_df) == [(1.0, None, 2)]
    assert rename(df, {"a": "b", "b": "a"}).first().asDict() == {
        "a": "2",
        "b": 1,
        "extra": 0,
    }
    assert columns_between(df, "a", "extra") == ["a", "extra"]


def test_settings_preserve_defaults_and_reject_invalid_values():
    settings = Settings.from_mapping(
        {"rod": {"material": "brass"}, "sensor_sigma": {"t_5": 0.5}}
    )
    assert settings.rod.material == "brass" and settings.sensor_sigma["t_1"] == 2.2
    assert settings.instrument_half_width("t_5") == pytest.approx(
        0.5 * 2.2621571628 / 3
    )
    with pytest.raises(ValueError, match="tail_length"):
        Settings(tail_length=0)
    with pytest.raises(ValueError, match="no parameters"):
        Settings(fit={"h": 1.0})
    with pytest.raises(ValueError, match="no room"):
        Settings.from_mapping({"fit": {"k": {"start": 400, "low": 400, "high": 400}}})
