"""Skyweave: cross-matching and joining sky surveys on Apache Spark."""

from skyweave.operators.assignment import one_to_one
from skyweave.operators.crossmatch import CrossMatch
from skyweave.operators.deliveries import add_delivery
from skyweave.operators.foreign import ForeignMatch, ForeignSurvey
from skyweave.operators.linking import with_groups
from skyweave.operators.lookup import fetch_listed, with_coordinates
from skyweave.operators.neighbours import (
    nearest,
    nearest_anywhere,
    nearest_in_cones,
    pairs_in_cones,
    pairs_within,
)
from skyweave.plans.products import merge_published
from skyweave.session import build_session
from skyweave.sources.batches import compact
from skyweave.sources.configs import load_config, resolve_config
from skyweave.sources.datasets import open_dataset, publish
from skyweave.sources.filed import FiledRecords
from skyweave.sources.layout import StoredSurvey

__all__ = [
    "CrossMatch",
    "FiledRecords",
    "ForeignMatch",
    "ForeignSurvey",
    "StoredSurvey",
    "add_delivery",
    "build_session",
    "compact",
    "fetch_listed",
    "load_config",
    "merge_published",
    "nearest",
    "nearest_anywhere",
    "nearest_in_cones",
    "one_to_one",
    "open_dataset",
    "pairs_in_cones",
    "pairs_within",
    "publish",
    "resolve_config",
    "with_coordinates",
    "with_groups",
]
