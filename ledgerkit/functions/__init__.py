"""Column expressions shared by the plans: money, calendar, codes and text."""
