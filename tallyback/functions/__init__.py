"""Column expressions, all of which run inside the JVM.

Expressions applied to every column of a feed are built as SQL strings. Each ``Column`` operator
is a Py4J call into the JVM, and several hundred of them would add a second to every query.
"""
