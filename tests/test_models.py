"""Test model selection for the churn classifiers."""

import math
from datetime import date

import numpy as np
import pytest

from stayline.analytics.risk import is_current_subscriber, build_features
from stayline.models import evaluation

AS_OF = date(2024, 6, 30)
SEED = 42


def test_select_best_candidate_breaks_ties_alphabetically():
    fold_results = [
        evaluation.FoldResult(name, 1, 10, 0.9) for name in ("zebra", "aardvark")
    ]
    assert evaluation.select_best_candidate(fold_results) == "aardvark"
