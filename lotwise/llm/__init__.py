"""Operations that prepare a text corpus for language-model training.

Every operator takes and returns DataFrames (or is a column function over a text
column); ``queries`` runs each of them over the tables of one folder.
"""
