"""Brute-force reference models of the jobs, written in row-by-row Python and sharing no code with the library.

Each model takes the input tables and returns the expected rows for the job of the same name.
"""

import inspect

from tests.model import audit, delivery, history, messages, metrics, reports, sites

MODELS = {
    name: model
    for module in (audit, delivery, history, messages, metrics, reports, sites)
    for name, model in vars(module).items()
    if inspect.isfunction(model)
    and list(inspect.signature(model).parameters) == ["data"]
    and name[0] != "_"
}
