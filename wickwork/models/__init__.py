"""Forecasting models that predict the scaled close from a window's feature matrix, with distributed training."""
