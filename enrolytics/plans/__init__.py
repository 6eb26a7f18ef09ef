"""The registry analyses, each a function of feed DataFrames."""
