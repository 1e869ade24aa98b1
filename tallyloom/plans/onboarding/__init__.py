"""Merchant onboarding: a data mart and reports built from an application change log and four dimensions."""
