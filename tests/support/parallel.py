"""Run the cases of a parametrised test at the same time.

Jobs this small spend most of their time being planned, which one thread cannot speed up.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest


def in_parallel(test):
    """The first case runs all that were selected; each case then reports its own outcome.

    Besides its parameters, the test may use only fixtures that all cases can share.
    """
    outcomes = {}

    def case(request, **_):
        if not outcomes:
            shared = set(inspect.signature(test).parameters) - set(
                request.node.callspec.params
            )
            fixtures = {name: request.getfixturevalue(name) for name in shared}
            with ThreadPoolExecutor(7) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        outcomes[item] = pool.submit(
                            test, **fixtures, **item.callspec.params
                        )
        outcomes[request.node].result()

    extra = inspect.Parameter("request", inspect.Parameter.POSITIONAL_OR_KEYWORD)
    case.__signature__ = inspect.Signature(
        [*inspect.signature(test).parameters.values(), extra]
    )
    return case


on_both_warehouses = pytest.mark.parametrize("kind", ["sample", "odd"])
