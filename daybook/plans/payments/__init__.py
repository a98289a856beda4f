"""Payments: currency conversion using stored exchange rates, and attribution to users and sessions."""
