"""Spending analysis by payer, reason for care, patient segment and department."""
