"""Scalar and aggregate expressions shared across jobs. They accept columns or column names."""
