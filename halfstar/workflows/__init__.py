"""Multi-step pipelines that take DataFrames and write their results as tables in an output directory."""
