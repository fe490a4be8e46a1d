from __future__ import annotations

import pytest

from tests.support.tables import Tables


@pytest.fixture(scope="session")
def sample(sample_root) -> Tables:
    return Tables(sample_root / "sf0.01")
