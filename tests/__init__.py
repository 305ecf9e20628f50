"""Test suite for touchline."""

import pytest

pytest.register_assert_rewrite("tests.support")
