from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillsight.errors import SettingsError
from tillsight.runtime import materialize, create_scratch_dir, get_shared_dir
from tillsight.settings import Settings, SourceSettings, load_settings


def test_example_settings_match_defaults():
    example = load_settings(Path(__file__).parents[1] / "conf/settings.yaml")
    assert example == replace(
        Settings(), output_dir="output", source=SourceSettings("export/")
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("modle: {}", "Unknown setting 'modle'"),
        ("model: 3", "Expected a section"),
        ("model: {at_risk_share: 10}", "between 0 and 1"),
        ("anomaly: {min_days: 40}", "at most window_days"),
        ("source: {columns: {colour: Colour}}", "Cannot map"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    (tmp_path / "settings.yaml").write_text(text)
    with pytest.raises(SettingsError, match=complaint):
        load_settings(tmp_path / "settings.yaml")


def test_scratch_and_checkpoints_use_session_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert create_scratch_dir(spark, "test").startswith(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
