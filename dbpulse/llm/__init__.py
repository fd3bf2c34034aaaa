"""Operators that prepare text corpora for language-model training.

They stand beside the telemetry reports and use only the library's session
helpers; nothing else in the library depends on them.
"""
