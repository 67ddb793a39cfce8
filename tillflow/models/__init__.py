"""Models fitted to historical sales: weights, segments, forecasts, late-arrival risk and price elasticity."""
