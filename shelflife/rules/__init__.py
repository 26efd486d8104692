"""Deletion eligibility rules, shared by reports and purges to keep them consistent."""
