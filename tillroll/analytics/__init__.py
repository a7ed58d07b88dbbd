"""Analytics implemented as DataFrame transformations.

Unless documented otherwise, duplicate rows are counted, strings are compared exactly, null keys
form one group, ties are broken by lowest id and money is summed as exact decimals. Each ``*_query``
function runs its analysis on a directory of Parquet tables and returns monetary columns as doubles.
"""
