"""Distributed model fits: least squares, mixed models, trees and forecasters."""
