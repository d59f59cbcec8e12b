"""Operators that turn a raw corpus into training data for language models.

Each module implements one DataFrame operator, and `queries` applies them to a data folder. All operators follow the
same conventions: null text is treated as an empty string, empty input produces an empty result, and an output column
replaces an input column of the same name. Documents are always processed whole, so a task's memory usage is
proportional to its longest document.
"""

from tapemill.operators.tasks import register_module_by_value

register_module_by_value(__name__)
