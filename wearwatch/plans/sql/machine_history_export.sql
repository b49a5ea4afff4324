SELECT machineid, tick, {{ $sensor }}, {{ error$n }}, {{ service$n }}, {{ failure$n }}
FROM @history
