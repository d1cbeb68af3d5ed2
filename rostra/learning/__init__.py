"""Models fitted to the tables: formula calibration, forecasts and teacher profiles."""
