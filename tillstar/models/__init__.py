"""Profit, repeat purchase and sales forecasting models, all trained without sampling."""
