"""Preparation of text for language-model training, at corpus scale.

Every operator takes and returns DataFrames and keeps its own general
interface; the ``run_*`` function beside it applies it to a folder of tables
with production settings. Nothing else in the library imports this package.
"""
