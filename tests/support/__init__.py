"""Shared test utilities: data builders, assertions, and a slow but simple reference implementation of the loads."""
