"""Readers for stored tables, log trees and topic stores."""
