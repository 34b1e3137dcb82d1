"""Tests that published map pages index every marker and render the current viewport."""

import json
import re
import shutil
import subprocess
from pathlib import Path

import pytest

from meritatlas.definitions import load_sql_definition
from meritatlas.plans.maps import publish_interactive_maps
from meritatlas.plans.shared import load_mapped_schools
from meritatlas.sources.site import write_map_page
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.map_data import build_legend
from meritatlas.steps.markers import ranked_markers, with_feature
from meritatlas.steps.schools import with_merit_color, with_merit_rank
from tests.support import latest_output_path, run_sql, write_schools


def read_page_settings(page_dir):
    return json.loads(
        re.search(
            r"const settings = (.*);", (page_dir / "index.html").read_text("utf-8")
        )[1]
    )


def collect_indexed_features(page_dir, index_entry):
    """Recursively collect an index entry's features and verify its marker count and bounding box."""
    lines = (page_dir / index_entry["file"]).read_text("utf-8").split("\n")[:-1]
    records = [
        json.loads(line.removeprefix("atlas.add(").removesuffix(");")) for line in lines
    ]
    if index_entry["level"]:
        records = [
            feature
            for child_entry in records
            for feature in collect_indexed_features(page_dir, child_entry)
        ]
    lons, lats = zip(*(feature["geometry"]["coordinates"] for feature in records))
    expected = {
        "south": min(lats),
        "west": min(lons),
        "north": max(lats),
        "east": max(lons),
        "markers": len(records),
    }
    assert expected.items() <= index_entry.items()
    return records


def test_merit_and_ranked_pages_contain_all_markers(cluster, odd_dir, tmp_path):
    files_df = publish_interactive_maps(cluster, odd_dir, str(tmp_path))
    for name, layer in (
        ("merit_page", "typed_cache_only_run"),
        ("ranked_page", "ranked_marker_layer"),
    ):
        page_dir, popups = (
            latest_output_path(tmp_path, "site") / name,
            run_sql(odd_dir, load_sql_definition(layer))["popup"].to_pylist(),
        )
        features = [
            feature
            for entry in read_page_settings(page_dir)["files"]
            for feature in collect_indexed_features(page_dir, entry)
        ]
        assert sorted(feature["properties"]["popup"] for feature in features) == sorted(
            popups
        )
        assert sum(
            band["schools"] for band in read_page_settings(page_dir)["legend"]
        ) == len(popups)
        assert sum(
            file.markers for file in files_df.collect() if file.page == name
        ) == len(popups)


@pytest.fixture(scope="module")
def deep_page(spark, tmp_path_factory):
    """Write a page with a grid of 6,000 markers, using small files to force a two-level index."""
    site_dir = tmp_path_factory.mktemp("site")
    # The school name is a synthetic XSS payload.
    school = {"school_name": "<img src=x onerror=alert(1)>", "owner_type": "Enskild"}
    grid = [
        {
            **school,
            "point": (56 + n // 60 / 10, 12 + n % 60 / 10),
            "merit_raw": str(n / 20),
        }
        for n in range(6_000)
    ]
    schools_df = with_merit_color(
        with_merit_rank(
            load_mapped_schools(Workspace(spark, write_schools(site_dir, grid)))
        )
    )
    features_df = with_feature(ranked_markers(schools_df, typed=True))
    write_map_page(
        str(site_dir / "page"),
        "Ranks",
        features_df,
        build_legend(schools_df, typed=True),
        entries_per_file=50,
    )
    return site_dir / "page"


def test_large_layer_uses_two_level_index(deep_page):
    root_entries = read_page_settings(deep_page)["files"]
    assert len(root_entries) <= 50 and {entry["level"] for entry in root_entries} == {1}
    labels = [
        feature["properties"]["label"]
        for entry in root_entries
        for feature in collect_indexed_features(deep_page, entry)
    ]
    assert sorted(map(int, labels)) == list(range(1, 6_001))


@pytest.mark.skipif(
    not shutil.which("node"), reason="needs Node.js to run the page's script"
)
def test_page_renders_clusters_zoomed_out_and_markers_zoomed_in(deep_page):
    def render_viewport(*bounds):
        harness = Path(__file__).with_name("draw_page.js")
        return json.loads(
            subprocess.check_output(
                ["node", harness, deep_page, json.dumps(bounds)], timeout=60
            )
        )

    zoomed_out = render_viewport(50, 0, 70, 30)
    zoomed_in = render_viewport(59.95, 14.95, 60.25, 15.25)
    assert zoomed_out["popups"] == [] and sum(zoomed_out["bubbles"]) == 6_000
    assert zoomed_in["bubbles"] == [] and 9 <= len(zoomed_in["popups"]) < 1_000
    assert all(
        "&lt;img" in popup and popup.startswith("<b>#") for popup in zoomed_in["popups"]
    )
    assert "6000 private" in zoomed_in["legend"]
