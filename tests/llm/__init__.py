"""Tests for the text operators. All texts, chats and pages are synthetic."""
