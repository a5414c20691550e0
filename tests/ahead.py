"""Run slow tests and their cases concurrently, since small Spark jobs leave most cores idle."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

# Tests that use only these fixtures have no side effects on other tests.
SHARED_FIXTURES = {"spark", "sample_folder", "awkward_folder"}

OUTCOME_KEY = pytest.StashKey[Future]()


def run_cases(
    request: pytest.FixtureRequest, func: Callable, *param_names: str
) -> dict[tuple, Future]:
    """Call ``func`` with the named parameters of each selected test that uses the fixture.

    Exceptions are captured in the futures, so each one fails only its own test.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    tests = [test for test in module_tests if request.fixturename in test.fixturenames]
    cases = [
        tuple(test.callspec.params[name] for name in param_names) for test in tests
    ]
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(func, *case) for case in cases}


def run_independent_tests(request: pytest.FixtureRequest) -> None:
    """Run a module's selected read-only Spark tests concurrently and stash their outcomes."""
    with ThreadPoolExecutor(8) as pool:
        for test in (
            test for test in request.session.items if test.module is request.module
        ):
            if hasattr(test.obj, "hypothesis"):
                continue
            marks = test.iter_markers("parametrize")
            param_names = [name for mark in marks for name in mark.args[0].split(", ")]
            fixtures = inspect.signature(test.obj).parameters.keys() - param_names
            if "spark" in fixtures and fixtures <= SHARED_FIXTURES:
                arguments = {name: request.getfixturevalue(name) for name in fixtures}
                arguments |= {name: test.callspec.params[name] for name in param_names}
                test.stash[OUTCOME_KEY] = pool.submit(test.obj, **arguments)
