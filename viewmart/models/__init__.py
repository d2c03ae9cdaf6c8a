"""Models trained on the clickstream. All state that scales with the input stays in DataFrames."""
