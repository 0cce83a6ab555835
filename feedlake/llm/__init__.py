"""Building training data from text: cleaning, near-duplicate removal, search and packing.

Every operator is a function from DataFrames to a DataFrame.  Code that runs
in Python tasks is sent with each task, so executors need no installed copy.
"""

from feedlake.sources.shipping import ship_by_value

ship_by_value(__name__)
