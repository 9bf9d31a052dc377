"""Distributed ML models for risk, cost, segmentation, forecasting and record linkage."""
