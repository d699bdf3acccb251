"""Jobs for the weekly call queue and call outcomes."""
