"""Rating, forecasting and clustering models. All state that scales with the number of teams is kept in DataFrames."""
